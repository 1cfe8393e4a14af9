"""Traffic reports over cleaned requests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hour,
    lit,
    log,
    lpad,
    percentile_approx,
    row_number,
    stddev_samp,
    to_date,
)

from quern.functions.numeric import any_of
from quern.operators.access_log import (
    NOT_FOUND,
    OK,
    REQUEST_COLUMNS,
    cleaned_field,
    is_request,
)
from quern.operators.ranking import RankingSpec, most_frequent
from quern.operators.reshape import explode_rows

# 2**14 HyperLogLog registers give a 0.8% standard error; percentile rank error is at most 1/2000.
HOST_SKETCH_BITS = 14
SIZE_SKETCH_ACCURACY = 2000


def audit_nulls(parsed: DataFrame) -> DataFrame:
    """Count nulls per field and rows with any null, before and after cleaning, in one pass."""

    def build_stage_rows(
        stage: str, row_filter: Column, get_column: Callable[[str], Column]
    ) -> list[dict]:
        null_checks = {field: get_column(field).isNull() for field in REQUEST_COLUMNS}
        null_checks["any"] = any_of(null_checks.values())
        n_rows = count_if(row_filter)
        return [
            {
                "stage": stage,
                "field": field,
                "n_rows": n_rows,
                "n_null": count_if(row_filter & is_null),
            }
            for field, is_null in null_checks.items()
        ]

    parsed_counts = build_stage_rows("parsed", lit(True), col)
    cleaned_counts = build_stage_rows("cleaned", is_request(), cleaned_field)
    return parsed.select(explode_rows(*parsed_counts, *cleaned_counts))


def summarize_traffic(requests: DataFrame) -> DataFrame:
    """Aggregate request counts and size statistics by status, with an ``all`` rollup row."""
    size = col("content_size")
    return (
        requests.rollup("status")
        .agg(
            count("*").alias("requests"),
            log(count("*")).alias("log_requests"),
            F.min(size).alias("min_size"),
            F.max(size).alias("max_size"),
            avg(size).alias("mean_size"),
            stddev_samp(size).alias("std_size"),
        )
        .withColumn("status", coalesce(col("status").cast("string"), lit("all")))
        .withColumnRenamed("status", "status_group")
    )


def rank_hosts_and_endpoints(requests: DataFrame) -> DataFrame:
    """Rank hosts and endpoints by request count: overall, among errors and among 404 responses."""
    is_not_found = col("status") == NOT_FOUND
    ranking_specs = [
        RankingSpec("hosts", "host", 10),
        RankingSpec("endpoints", "endpoint", 20),
        RankingSpec("error_endpoints", "endpoint", 10, col("status") != OK),
        RankingSpec("not_found_endpoints", "endpoint", 20, is_not_found),
        RankingSpec("not_found_hosts", "host", 20, is_not_found),
    ]
    return most_frequent(requests, ranking_specs, count="requests")


def count_daily_hosts(
    requests: DataFrame, day: Callable[[str], Column] = to_date
) -> DataFrame:
    """Count exact distinct hosts and requests per date; ``day=F.dayofmonth`` combines months."""
    host_counts = requests.groupBy(
        day("request_time").alias("log_date"), "host"
    ).count()
    return (
        host_counts.filter(col("log_date").isNotNull())
        .groupBy("log_date")
        .agg(count("host").alias("hosts"), F.sum("count").alias("requests"))
    )


def estimate_daily_stats(requests: DataFrame) -> DataFrame:
    """Estimate daily distinct hosts and size percentiles, shuffling only fixed-size sketches."""
    size_percentiles = percentile_approx(
        "content_size", [0.5, 0.99], SIZE_SKETCH_ACCURACY
    )
    hosts_estimate = hll_sketch_estimate(hll_sketch_agg("host", HOST_SKETCH_BITS))
    return (
        requests.filter(col("request_time").isNotNull())
        .groupBy(to_date("request_time").alias("log_date"))
        .agg(
            count("*").alias("requests"),
            hosts_estimate.alias("hosts_estimate"),
            size_percentiles[0].alias("median_size"),
            size_percentiles[1].alias("p99_size"),
        )
    )


def build_status_timeline(
    requests: DataFrame,
    status: int = NOT_FOUND,
    count_column: str = "not_found",
    top_n_days: int = 3,
) -> DataFrame:
    """Count ``status`` responses in total, by day and by hour of day, and flag the top days."""
    request_time = col("request_time")
    buckets = requests.filter(col("status") == status).select(
        explode_rows(
            {"grain": "total", "bucket": "all"},
            {"grain": "day", "bucket": to_date(request_time).cast("string")},
            {
                "grain": "hour",
                "bucket": lpad(hour(request_time).cast("string"), 2, "0"),
            },
        )
    )
    counts = (
        buckets.dropna().groupBy("grain", "bucket").agg(count("*").alias(count_column))
    )
    rank = row_number().over(
        Window.partitionBy("grain").orderBy(desc(count_column), "bucket")
    )
    return counts.withColumn("is_worst", (col("grain") == "day") & (rank <= top_n_days))
