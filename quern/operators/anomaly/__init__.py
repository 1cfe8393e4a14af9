"""Anomaly detectors and outlier flagging. Higher scores indicate more anomalous rows."""
