"""Clustering algorithms and evaluation metrics for deduplicated, weighted vectors."""
