"""Parse daily price bars from stored market API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    from_json,
    get,
    last,
    lit,
    median,
    posexplode,
    when,
)

from quern.functions.documents import parse_json_object
from quern.functions.text import parse_strict_date, parse_strict_number
from quern.operators.ranking import latest_per_key
from quern.plans.job import JobResult
from quern.runtime import with_computed_columns
from quern.sources.keyed_table import KeyedTable

# Read rows as strings first, since one malformed row would otherwise null the whole array.
PAYLOAD_SCHEMA = "dataset struct<dataset_code: string, column_names: array<string>, data: array<string>>"
# Payload header names for the bar columns.
DATE_HEADER = "Date"
NUMBER_HEADERS = {
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "volume": "Traded Volume",
}
BAR_KEY = ("ticker", "trade_date")
BAR_VERSION = ("fetched_at", "fetch_id", "pos")
BAR_SCHEMA = """ticker string, trade_date date, open_price double, high_price double,
    low_price double, close_price double, volume double,
    fetched_at timestamp_ntz, fetch_id bigint, pos int"""


def _is_successful_response() -> Column:
    return (col("http_status") == 200) & (col("content_type") == "application/json")


def decode_bars(
    responses: DataFrame, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Parse bars from valid responses, optionally filtered to an inclusive date range.

    Values are looked up by header name, so responses may reorder or omit columns. Bars without
    a ticker or a valid date are dropped.
    """
    headers = {"trade_date": DATE_HEADER} | NUMBER_HEADERS
    payloads = with_computed_columns(
        responses.filter(_is_successful_response()),
        {"dataset": parse_json_object("body", PAYLOAD_SCHEMA)["dataset"]},
    )
    column_indices = {
        f"{name}_at": array_position("dataset.column_names", header).cast("int") - 1
        for name, header in headers.items()
    }
    exploded = payloads.withColumns(
        column_indices | {"ticker": col("dataset.dataset_code")}
    ).select("*", posexplode("dataset.data").alias("pos", "row"))
    parsed = with_computed_columns(
        exploded, {"cells": from_json("row", "array<string>")}
    )
    raw_values = {name: get("cells", f"{name}_at") for name in headers}
    bars = with_computed_columns(
        parsed, {"trade_date": parse_strict_date(raw_values["trade_date"])}
    ).select(
        *BAR_KEY,
        *(parse_strict_number(raw_values[name]).alias(name) for name in NUMBER_HEADERS),
        *BAR_VERSION,
    )
    if start:
        bars = bars.filter(col("trade_date") >= lit(start).cast("date"))
    if end:
        bars = bars.filter(col("trade_date") <= lit(end).cast("date"))
    return bars.dropna(subset=BAR_KEY)


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Return rejected non-HTML responses with a ``reason`` of ``failed`` or ``unreadable``."""
    dataset = parse_json_object("body", "dataset struct<dataset_code: string>")[
        "dataset"
    ]
    parse_error = when(dataset["dataset_code"].isNull(), "unreadable")
    reason = when(_is_successful_response(), parse_error).otherwise("failed")
    non_html = responses.filter(~col("content_type").eqNullSafe("text/html"))
    return with_computed_columns(non_html, {"reason": reason}).filter(
        col("reason").isNotNull()
    )


def bar_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed bar table, where a newer version of a bar replaces the entire row."""
    return KeyedTable(spark, path, BAR_SCHEMA, BAR_KEY, BAR_VERSION)


def ingest_payloads(
    responses: DataFrame,
    table_dir: str,
    start: str | None = None,
    end: str | None = None,
) -> JobResult:
    """Upsert a batch of responses into the bar table; return the table and rejected responses."""
    table = bar_table(responses.sparkSession, table_dir)
    table.upsert(decode_bars(responses, start, end))
    return JobResult(
        table.read().select(*BAR_KEY, *NUMBER_HEADERS, "fetch_id"),
        {"unusable_responses": rejected_responses(responses)},
    )


def year_summary(responses: DataFrame, year: int) -> DataFrame:
    """Compute price extremes, largest moves and volume statistics per ticker for a calendar year.

    After deduplication a ticker has at most 366 bars, so a per-ticker window and an exact
    median are safe here.
    """
    bars = decode_bars(responses, f"{year:04d}-01-01", f"{year:04d}-12-31")
    close = col("close_price")
    window = Window.partitionBy("ticker").orderBy("trade_date")
    prev_close = last(close, True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        latest_per_key(bars, BAR_KEY, BAR_VERSION)
        .withColumn("close_change", F.abs(close - prev_close))
        .groupBy("ticker")
        .agg(
            count("*").alias("n_days"),
            F.min("open_price").alias("min_open"),
            F.max("open_price").alias("max_open"),
            F.max("high_price").alias("max_high"),
            F.min("low_price").alias("min_low"),
            F.max(col("high_price") - col("low_price")).alias("max_day_range"),
            (F.max(close) - F.min(close)).alias("close_spread"),
            F.max("close_change").alias("max_close_change"),
            avg("volume").alias("mean_volume"),
            median("volume").alias("median_volume"),
        )
    )
