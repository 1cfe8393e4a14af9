"""Stock prices: market API ingestion, time series statistics and forecasting."""
