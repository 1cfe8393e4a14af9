"""Jobs over the ``store_orders`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log

from quern.functions.numeric import is_finite
from quern.operators.cleaning import normalize_missing
from quern.operators.distributions import (
    density_curves,
    histogram,
    mean_confidence_intervals,
)
from quern.operators.profile import describe
from quern.operators.regression.pairs import correlation_matrix, fit_trend_lines
from quern.operators.reshape import to_long
from quern.plans.store import outliers, regressions
from quern.sources.tables import read_table

NUMERIC = ("sales_amount", "quantity", "discount", "profit")
MONEY = ("sales_amount", "profit")
FORMULA = "profit ~ category + log_sales + discount - 1"


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_orders")


def _unpivot_measures(
    orders: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    return to_long(orders, columns, "measure", "value", id_columns).filter(
        is_finite("value")
    )


def store_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric order columns, including quartiles to reveal heavy tails."""
    return describe(
        normalize_missing(_read_orders(spark, data_dir).select(*NUMERIC))
    ).drop("data_type")


def store_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric order columns."""
    return correlation_matrix(_read_orders(spark, data_dir), NUMERIC)


def store_histograms(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute histograms of the numeric columns, plus log sales as sales are heavy-tailed."""
    orders = _read_orders(spark, data_dir).withColumn("log_sales", log("sales_amount"))
    return histogram(
        _unpivot_measures(orders, [*NUMERIC, "log_sales"]), "value", ["measure"], bins
    )


def store_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare kernel density estimates of sales and profit with fitted normal densities."""
    return density_curves(
        _unpivot_measures(_read_orders(spark, data_dir), MONEY), "value", ["measure"]
    )


def store_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean sales and profit with confidence intervals."""
    orders = _read_orders(spark, data_dir).filter(col("order_date").isNotNull())
    return mean_confidence_intervals(
        _unpivot_measures(orders, MONEY, ["order_date"]),
        "value",
        ["measure", "order_date"],
    )


def store_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress profit on discount for each product sub-category."""
    orders = _read_orders(spark, data_dir).filter(col("sub_category").isNotNull())
    return fit_trend_lines(orders, "profit", "discount", ["sub_category"]).drop(
        "correlation"
    )


def store_profit_regression(
    spark: SparkSession,
    data_dir: str,
    target: str = regressions.TARGET,
    predictors: Sequence[str] = regressions.PREDICTORS,
    output_dir: str | None = None,
) -> DataFrame:
    """Regress ``target`` (profit by default) and return coefficients with their uncertainty."""
    return regressions.fit_regression(
        _read_orders(spark, data_dir), target, predictors
    ).deliver(output_dir)


def store_formula_regression(
    spark: SparkSession, data_dir: str, formula: str = FORMULA
) -> DataFrame:
    """Fit a regression specified by an R-style formula."""
    return regressions.fit_formula_regression(_read_orders(spark, data_dir), formula)


def store_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare nested profit models with partial F-tests on the added predictors."""
    return regressions.fit_nested_models(_read_orders(spark, data_dir))


def store_regression_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order line's residual and leverage diagnostics for the profit regression."""
    return regressions.compute_influence(_read_orders(spark, data_dir))


def store_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Q-Q plot data to check the profit regression's residuals for normality."""
    return regressions.compute_residual_quantiles(_read_orders(spark, data_dir))


def store_refit_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the profit regression before and after removing outliers."""
    return regressions.refit_without_outliers(_read_orders(spark, data_dir))


def store_sigma_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the order lines whose sales or profit fall outside the three-sigma limits."""
    return outliers.detect_sigma_outliers(_read_orders(spark, data_dir)).deliver(
        output_dir
    )


def store_isolation_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score order lines with isolation forests and flag the top 1%."""
    return outliers.detect_isolation_outliers(_read_orders(spark, data_dir)).deliver(
        output_dir
    )


def store_cluster_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag the order lines farthest from the large discount-profit clusters (CBLOF)."""
    return outliers.detect_cluster_outliers(_read_orders(spark, data_dir)).deliver(
        output_dir
    )


def store_reconstruction_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag the order lines with the highest reconstruction error on discount and profit."""
    return outliers.detect_reconstruction_outliers(
        _read_orders(spark, data_dir)
    ).deliver(output_dir)


def store_detector_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the three detectors by threshold, outlier count and agreement."""
    return outliers.compare_detectors(_read_orders(spark, data_dir)).deliver(output_dir)


def store_density_clusters(
    spark: SparkSession, data_dir: str, radii: Sequence[float] = (0.01, 0.1, 0.5)
) -> DataFrame:
    """Run DBSCAN on scaled discount and profit, labelling unclustered order lines as noise."""
    return outliers.find_density_clusters(_read_orders(spark, data_dir), radii)
