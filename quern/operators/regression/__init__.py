"""Least squares regression with classical inference and diagnostics."""
