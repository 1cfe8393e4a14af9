"""Encoding, fitting, tuning and explaining binary classifiers."""
