"""Retail order lines: distributions, profit regressions and anomaly detection."""
