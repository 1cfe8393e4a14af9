"""Evaluation metrics for predictions and clusterings, computed with aggregations."""
