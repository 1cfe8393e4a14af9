"""Order line outlier detection: a three-sigma rule and three detectors that flag the top 1%."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from quern.functions.numeric import is_finite
from quern.operators.anomaly import flags
from quern.operators.anomaly.distance import cblof_scores, reconstruction_score
from quern.operators.anomaly.isolation import isolation_score, isolation_scores
from quern.operators.cleaning import drop_incomplete_rows
from quern.operators.clustering.grid import grid_dbscan
from quern.operators.clustering.points import WeightedPoints
from quern.operators.grids import build_uniform_grid
from quern.operators.joins import lookup_join
from quern.operators.reshape import explode_rows, union_all, to_long
from quern.operators.scaling import Scaler, fit_min_max_scalers
from quern.plans.job import JobResult
from quern.runtime import run_in_parallel, materialize, ensure_min_partitions

DETAIL_COLUMNS = ("city", "category", "sub_category", "product_name", "quantity")
SIGMA_RULES = (
    flags.SigmaRule("sales_amount", two_sided=False),
    flags.SigmaRule("profit", population=True),
)
PAIR_COLUMNS = ("discount", "profit")
SCALED_PAIR_COLUMNS = ("discount_scaled", "profit_scaled")
FEATURE_SETS = {
    "sales_amount": ("sales_amount",),
    "profit": ("profit",),
    "discount_profit": PAIR_COLUMNS,
}


def detect_sigma_outliers(orders: DataFrame) -> JobResult:
    """Find three-sigma outliers and report each measure's limits and outlier count."""
    outliers = materialize(
        flags.find_sigma_outliers(orders, SIGMA_RULES, ["row_id", *DETAIL_COLUMNS])
    )
    result_df = flags.with_extreme_ranks(
        outliers, "measure_value", "row_id", ["measure"]
    ).select(
        "measure",
        "row_id",
        "measure_value",
        "limit_value",
        *DETAIL_COLUMNS,
        col("top_place").isNotNull().alias("in_top_ten"),
        col("bottom_place").isNotNull().alias("in_bottom_ten"),
    )
    counts = outliers.groupBy("measure").agg(count("*").alias("n_outliers"))
    limits = flags.sigma_limits(orders, SIGMA_RULES).join(counts, "measure", "left")
    return JobResult(result_df, {"limits": limits.fillna({"n_outliers": 0})})


def detect_isolation_outliers(orders: DataFrame) -> JobResult:
    """Flag outliers with one isolation forest per feature set; report univariate score curves."""
    spark = orders.sparkSession
    is_complete = {name: is_finite(*columns) for name, columns in FEATURE_SETS.items()}

    def build_stats_expr(name: str) -> Column:
        feature = when(is_complete[name], col(FEATURE_SETS[name][0]))
        return struct(count(feature), F.min(feature), F.max(feature)).alias(name)

    feature_stats = orders.agg(*map(build_stats_expr, FEATURE_SETS)).first()
    n_rows = [feature_stats[name][0] for name in FEATURE_SETS]

    def build_score_curve(name: str) -> DataFrame:
        low, high = (bound or 0.0 for bound in feature_stats[name][1:])
        score_columns = lit(name).alias("feature_set"), scores[name].alias("score")
        grid = build_uniform_grid(spark, {name: (low, high)})
        return grid.select(*score_columns, col(name).alias("value"))

    # Splits are drawn uniformly between a node's min and max, so no feature scaling is needed.
    forest_scores = isolation_scores(
        orders, list(FEATURE_SETS.values()), "row_id", n_rows=n_rows
    )
    scores = dict(zip(FEATURE_SETS, forest_scores, strict=True))
    score_rows = (
        {"feature_set": name, "score": score, "is_complete": is_complete[name]}
        for name, score in scores.items()
    )
    scored = (
        ensure_min_partitions(orders, "row_id")
        .select(explode_rows(*score_rows), "row_id")
        .filter("is_complete")
    )
    flagged = flags.flag_top_fraction(scored.drop("is_complete"), ["feature_set"])
    curves = union_all(
        build_score_curve(name)
        for name, columns in FEATURE_SETS.items()
        if len(columns) == 1
    )
    return JobResult(
        flagged.select("feature_set", "row_id", "score", "is_outlier"),
        _build_outlier_reports(flagged, orders) | {"score_curves": curves},
    )


def detect_cluster_outliers(orders: DataFrame) -> JobResult:
    """Flag discount-profit pairs that are far from every large cluster, using CBLOF scores."""
    scaled_orders, _ = _scale_columns(orders, PAIR_COLUMNS)
    scores = cblof_scores(scaled_orders, SCALED_PAIR_COLUMNS, "row_id")
    return _flag_pairs(
        scaled_orders.withColumns(scores).select("row_id", *scores), orders
    )


def find_density_clusters(orders: DataFrame, radii: Sequence[float]) -> DataFrame:
    """Assign DBSCAN ``kind`` and ``cluster_id`` per row and ``radius``; noise marks outliers."""
    scaled_orders, _ = _scale_columns(orders, PAIR_COLUMNS)
    vectors = scaled_orders.select(
        "row_id", array(*SCALED_PAIR_COLUMNS).alias("vector")
    )
    labelled = grid_dbscan(
        WeightedPoints.of(vectors, "row_id", "vector"), len(PAIR_COLUMNS), radii
    )
    assignments = lookup_join(
        vectors, materialize(labelled.drop("point_id", "weight")), "vector", "inner"
    )
    return assignments.select("radius", "row_id", "kind", "cluster_id")


def detect_reconstruction_outliers(orders: DataFrame) -> JobResult:
    """Flag discount-profit pairs with a high reconstruction error under one-component PCA."""
    scaled_orders, _ = _scale_columns(orders, PAIR_COLUMNS)
    score = reconstruction_score(scaled_orders, SCALED_PAIR_COLUMNS).alias("score")
    return _flag_pairs(
        scaled_orders.select("row_id", *SCALED_PAIR_COLUMNS, score), orders
    )


def compare_detectors(orders: DataFrame) -> JobResult:
    """Measure agreement between the three detectors and report scores on a unit-square grid."""
    spark, (scaled_orders, _) = orders.sparkSession, _scale_columns(
        orders, PAIR_COLUMNS
    )
    detectors = {
        "cluster": lambda: cblof_scores(scaled_orders, SCALED_PAIR_COLUMNS, "row_id")[
            "score"
        ],
        "isolation": lambda: isolation_score(
            scaled_orders, SCALED_PAIR_COLUMNS, "row_id"
        ),
        "reconstruction": lambda: reconstruction_score(
            scaled_orders, SCALED_PAIR_COLUMNS
        ),
    }
    score_columns = run_in_parallel(spark, lambda fit: fit(), detectors.values())
    scores = dict(zip(detectors, score_columns, strict=True))
    scored = to_long(scaled_orders, scores, "detector", "score", keep=["row_id"])
    flagged = flags.flag_top_fraction(scored, ["detector"])

    n_votes = array_size("flagged_by")
    agreement = (
        flagged.filter("is_outlier")
        .groupBy("row_id")
        .agg(collect_list("detector").alias("flagged_by"))
        .withColumn("detector", explode("flagged_by"))
        .groupBy("detector")
        .agg(
            count_if(n_votes == 1).alias("n_alone"),
            count_if(n_votes == len(detectors)).alias("n_unanimous"),
        )
    )
    comparison = flags.outlier_counts(flagged, ["detector"]).join(
        agreement, "detector", "left"
    )
    grid = build_uniform_grid(spark, dict.fromkeys(SCALED_PAIR_COLUMNS, (0, 1)))
    return JobResult(
        comparison.fillna({"n_alone": 0, "n_unanimous": 0}),
        {"score_grid": to_long(grid, scores, "detector", "score", grid.columns)},
    )


def _scale_columns(
    orders: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, Scaler]]:
    """Return complete rows with min-max scaled ``<column>_scaled`` columns, and the scalers."""
    complete_orders = drop_incomplete_rows(orders, columns)
    scalers = fit_min_max_scalers(complete_orders, columns)
    scaled_columns = {
        f"{name}_scaled": scaler.apply(name) for name, scaler in scalers.items()
    }
    return complete_orders.withColumns(scaled_columns), scalers


def _flag_pairs(scored: DataFrame, orders: DataFrame) -> JobResult:
    with_feature_set = scored.withColumn("feature_set", lit("discount_profit"))
    flagged = flags.flag_top_fraction(with_feature_set, ["feature_set"])
    result_df = flagged.select(*scored.columns, "is_outlier")
    return JobResult(result_df, _build_outlier_reports(flagged, orders))


def _build_outlier_reports(
    flagged: DataFrame, orders: DataFrame
) -> dict[str, DataFrame]:
    """Report outlier counts and the full order lines of the top and bottom ten outliers."""
    is_sales = col("feature_set") == "sales_amount"
    outliers = materialize(
        flagged.filter("is_outlier")
        .select("feature_set", "row_id", "score")
        .join(orders, "row_id")
        .withColumn(
            "amount", when(is_sales, col("sales_amount")).otherwise(col("profit"))
        )
    )
    ranked = flags.with_extreme_ranks(
        outliers, "amount", "row_id", ["feature_set"]
    ).drop("amount")
    return {
        "outlier_counts": flags.outlier_counts(flagged, ["feature_set"]),
        "extreme_outliers": ranked.dropna("all", subset=["top_place", "bottom_place"]),
    }
