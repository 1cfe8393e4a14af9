"""Jobs over the ``daily_prices`` table and the API responses in ``web_responses``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quern.operators.cleaning import drop_incomplete_rows
from quern.operators.timeseries.correlogram import correlogram
from quern.operators.timeseries.features import build_input_windows
from quern.operators.timeseries.forecasting import fit_autoregression, forecast_ahead
from quern.operators.timeseries.identification import select_order, unit_root_test
from quern.plans.prices import analysis, payloads
from quern.plans.prices.analysis import OPENING_PRICES
from quern.runtime import make_scratch_path
from quern.sources.tables import read_table

# Two-sided z-score for a 95% prediction interval.
Z_SCORE_95 = 1.96


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete_rows(read_table(spark, data_dir, "daily_prices"))


def price_payload_ingest(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    start: str | None = None,
    end: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the API responses into a new or existing table of daily bars and return it."""
    responses = read_table(spark, data_dir, "web_responses")
    table_dir = table_dir or make_scratch_path(spark, "bars")
    return payloads.ingest_payloads(responses, table_dir, start, end).deliver(
        output_dir
    )


def price_year_summary(
    spark: SparkSession, data_dir: str, year: int = 2017
) -> DataFrame:
    """Summarise one year of prices per ticker directly from the API responses."""
    return payloads.year_summary(read_table(spark, data_dir, "web_responses"), year)


def price_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add trend and volatility features: lags, changes, running totals and rolling statistics."""
    return analysis.rolling_features(_read_prices(spark, data_dir))


def price_training_windows(
    spark: SparkSession, data_dir: str, width: int = 60
) -> DataFrame:
    """Build scaled input windows from each series for a sequence model."""
    windows = build_input_windows(_read_prices(spark, data_dir), OPENING_PRICES, width)
    return windows.select("ticker", "trade_date", "is_test", "inputs", "target")


def price_autocorrelation(
    spark: SparkSession, data_dir: str, lags: int = 30
) -> DataFrame:
    """Compute correlograms of prices and daily changes for lag selection."""
    return correlogram(_read_prices(spark, data_dir), OPENING_PRICES, lags)


def price_unit_root_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each ticker's prices and daily changes for stationarity."""
    return unit_root_test(_read_prices(spark, data_dir), OPENING_PRICES)


def price_order_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the differencing order and lag order for each series."""
    return select_order(_read_prices(spark, data_dir), OPENING_PRICES)


def price_ar_model(spark: SparkSession, data_dir: str, lags: int = 5) -> DataFrame:
    """Fit an AR model to each ticker's full history of daily changes and forecast the next open."""
    return fit_autoregression(
        _read_prices(spark, data_dir), OPENING_PRICES, lags
    ).select(
        "ticker",
        "n_obs",
        *(col("phi")[index].alias(f"phi{index + 1}") for index in range(lags)),
        "residual_variance",
        col("forecast").alias("next_open"),
    )


def price_multi_step_forecast(
    spark: SparkSession, data_dir: str, days: int = 10
) -> DataFrame:
    """Forecast each ticker's opening price ``days`` trading days ahead, with 95% intervals."""
    forecast = col("forecast")
    margin = Z_SCORE_95 * col("std_error")
    return (
        forecast_ahead(_read_prices(spark, data_dir), OPENING_PRICES, days)
        .withColumnRenamed("trade_date", "last_date")
        .withColumns({"band_low": forecast - margin, "band_high": forecast + margin})
    )


def price_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute backtest errors per ticker for one-step forecasts and reconstructed price paths."""
    return analysis.horizon_errors(_read_prices(spark, data_dir))


def price_window_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress each opening price on the previous 60 and forecast the held-out days."""
    return analysis.regression_forecast(_read_prices(spark, data_dir)).deliver(
        output_dir
    )
