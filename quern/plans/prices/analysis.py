"""Features, forecasts and error metrics for each ticker's opening prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quern.operators.cleaning import drop_incomplete_rows
from quern.operators.metrics.errors import error_metrics
from quern.operators.reshape import to_long
from quern.operators.timeseries import features, forecasting
from quern.operators.timeseries.series import Series, lagged
from quern.plans.job import JobResult
from quern.runtime import materialize
from quern.sources.csv_files import read_csv

OPENING_PRICES = Series(keys=("ticker",), order="trade_date", value="open_price")
PRICE_SCHEMA = """ticker string, trade_date date, open_price double, high_price double,
    low_price double, close_price double, volume bigint"""
ROLLING_WINDOW_ROWS = 7


def rolling_features(prices: DataFrame, series: Series = OPENING_PRICES) -> DataFrame:
    """Compute lags, daily changes, cumulative sums and 7-row rolling price and change stats."""
    base_cols = ["ticker", "trade_date", "open_price"]
    values = features.lagged_values(series, ROLLING_WINDOW_ROWS)
    changes = features.lagged_differences(series, ROLLING_WINDOW_ROWS)
    lags = {"lag1": lagged(1), "lag5": lagged(5), "open_change": changes[0]}
    cumsum_cols = {"cum_open": col("open_price"), "cum_close": col("close_price")}
    rolling_stats = {
        "mean7": features.frame_mean(values),
        "std7": features.frame_stddev(values),
        "change_mean7": F.round(features.frame_mean(changes), 8),
        "change_std7": features.frame_stddev(changes),
    }
    observations = series.observations(
        series.spans(prices, ROLLING_WINDOW_ROWS, keep=["close_price"]),
        ROLLING_WINDOW_ROWS,
    )
    with_cumsums = series.window().running_sums(observations, cumsum_cols)
    return with_cumsums.withColumns(lags | rolling_stats).select(
        *base_cols, *lags, *cumsum_cols, *rolling_stats
    )


def backtest(prices: DataFrame, series: Series = OPENING_PRICES) -> JobResult:
    """Return one-step forecasts and error metrics, refitting the model before each test day."""
    return _evaluate_forecasts(forecasting.rolling_backtest(prices, series))


def backtest_files(
    spark: SparkSession, input_dir: str, **csv_options: object
) -> JobResult:
    """Backtest one-step forecasts on price CSV files with a header, dropping incomplete rows."""
    return backtest(
        drop_incomplete_rows(read_csv(spark, input_dir, PRICE_SCHEMA, **csv_options))
    )


def regression_forecast(
    prices: DataFrame, series: Series = OPENING_PRICES
) -> JobResult:
    """Forecast each test day from the previous 60 prices and report error metrics."""
    return _evaluate_forecasts(forecasting.window_forecast(prices, series))


def horizon_errors(prices: DataFrame, series: Series = OPENING_PRICES) -> DataFrame:
    """Compute backtest errors for one-step forecasts and the cumulative predicted-change path."""
    forecasts = materialize(forecasting.rolling_backtest(prices, series)).dropna(
        subset="forecast"
    )
    predicted_change = col("forecast") - col("base")
    paths = features.undifference(forecasts, series, predicted_change, "base", "path")
    horizons = {"one_step": "forecast", "path": "path"}
    predictions = to_long(
        paths, horizons, "horizon", "prediction", keep=["ticker", "actual"]
    )
    return error_metrics(predictions, "actual", "prediction", ["ticker", "horizon"])


def _evaluate_forecasts(forecasts: DataFrame) -> JobResult:
    rows = materialize(forecasts.select("ticker", "trade_date", "actual", "forecast"))
    return JobResult(
        rows, {"errors": error_metrics(rows, "actual", "forecast", ["ticker"])}
    )
