"""Operators for processing many time series of arbitrary length in parallel."""
