"""Linear regressions on order lines. A failed fit logs a warning and produces no rows."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, log

from quern.functions.tails import f_tail
from quern.operators.cleaning import drop_incomplete_rows
from quern.operators.moments import column_moments
from quern.operators.quantiles import exact_quantiles
from quern.operators.regression.formula import FORMULA_SCHEMA, fit_formula
from quern.operators.regression.least_squares import (
    COEFFICIENT_SCHEMA,
    STATISTICS_SCHEMA,
    LinearFit,
    ModelFitError,
)
from quern.plans.job import JobResult
from quern.sources.tables import create_empty_table, from_records

logger = logging.getLogger(__name__)

TARGET = "profit"
PREDICTORS = ("sales_amount", "quantity", "discount")
INFLUENCE_COLUMNS = (
    "fitted",
    "residual",
    "leverage",
    "pearson",
    "studentized",
    "p_value",
    "bonferroni_p",
)
STAGE_SCHEMA = "stage string, term string, estimate double, n bigint, adj_r2 double"


@contextmanager
def _catch_fit_errors(model: str) -> Iterator[list[tuple[str]]]:
    """Suppress ``ModelFitError``, logging its message and appending it to the yielded list."""
    errors = []
    try:
        yield errors
    except ModelFitError as error:
        logger.warning("cannot fit %s: %s", model, error)
        errors.append((str(error),))


def _drop_incomplete_rows(orders: DataFrame) -> DataFrame:
    return drop_incomplete_rows(orders, [TARGET, *PREDICTORS])


def fit_regression(
    orders: DataFrame, target: str, predictors: Sequence[str]
) -> JobResult:
    """Return OLS coefficients, with reports of fit statistics and errors such as collinearity."""
    spark = orders.sparkSession
    coefficients = []
    statistics = []
    with _catch_fit_errors(target) as errors:
        fit = LinearFit.of(
            drop_incomplete_rows(orders, [target, *predictors]), target, predictors
        )
        coefficients, fit_stats = fit.coefficients(), fit.statistics()
        f_p_value = float(
            f_tail(fit_stats["f_statistic"], len(predictors), fit.degrees)
        )
        statistics = [(*fit_stats.values(), f_p_value)]
    reports = {
        "fit": from_records(spark, statistics, f"{STATISTICS_SCHEMA}, f_p_value double")
    }
    if errors:
        reports["problems"] = from_records(spark, errors, "problem string")
    return JobResult(from_records(spark, coefficients, COEFFICIENT_SCHEMA), reports)


def refit_without_outliers(orders: DataFrame) -> DataFrame:
    """Return coefficients before (``all``) and after (``trimmed``) removing residual outliers."""

    def build_stage_rows(stage: str, fit: LinearFit) -> list[tuple]:
        adj_r2 = fit.statistics()["adj_r2"]
        return [
            (stage, term, estimate, n, adj_r2)
            for term, n, estimate, *_ in fit.coefficients()
        ]

    complete_orders = _drop_incomplete_rows(orders)
    rows = []
    with _catch_fit_errors(TARGET):
        initial_fit = LinearFit.of(complete_orders, TARGET, PREDICTORS)
        rows += build_stage_rows("all", initial_fit)
        rows += build_stage_rows(
            "trimmed",
            LinearFit.of(
                initial_fit.without_outliers(complete_orders), TARGET, PREDICTORS
            ),
        )
    return from_records(orders.sparkSession, rows, STAGE_SCHEMA)


def fit_nested_models(orders: DataFrame) -> DataFrame:
    """Fit nested models with one, three and five predictors in a single pass over the data."""
    quadratic_terms = {
        "sales_by_discount": col("sales_amount") * col("discount"),
        "discount_squared": col("discount") ** 2,
    }
    predictors = [*PREDICTORS, *quadratic_terms]
    moments = column_moments(
        _drop_incomplete_rows(orders).withColumns(quadratic_terms),
        [*predictors, TARGET],
    )
    rows, reduced_fit = [], None
    with _catch_fit_errors(TARGET):
        for k in (1, len(PREDICTORS), len(predictors)):
            fit = LinearFit.from_moments(
                moments.select([*range(k), -1]), TARGET, predictors[:k]
            )
            rows.append(
                (
                    *fit.statistics().values(),
                    fit.partial_f(reduced_fit) if reduced_fit else None,
                )
            )
            reduced_fit = fit
    return from_records(
        orders.sparkSession, rows, f"{STATISTICS_SCHEMA}, partial_f double"
    )


def compute_influence(orders: DataFrame) -> DataFrame:
    """Compute the residual, leverage and outlier test for each order line."""
    complete_orders = _drop_incomplete_rows(orders)
    with _catch_fit_errors(TARGET):
        fit = LinearFit.of(complete_orders, TARGET, PREDICTORS)
        return fit.with_influence(complete_orders).select("row_id", *INFLUENCE_COLUMNS)
    return complete_orders.limit(0).select(
        "row_id", *(lit(0.0).alias(name) for name in INFLUENCE_COLUMNS)
    )


def compute_residual_quantiles(orders: DataFrame) -> DataFrame:
    """Pair residual percentiles with standard normal quantiles for a Q-Q plot."""
    spark = orders.sparkSession
    complete_orders = _drop_incomplete_rows(orders)
    probabilities = {pct: pct / 100 for pct in range(1, 100)}
    normal_quantiles = from_records(
        spark,
        [(pct, p, NormalDist().inv_cdf(p)) for pct, p in probabilities.items()],
        "pct int, probability double, normal_quantile double",
    )
    with _catch_fit_errors(TARGET):
        residual = (
            LinearFit.of(complete_orders, TARGET, PREDICTORS)
            .residual()
            .alias("residual")
        )
        return (
            exact_quantiles(
                complete_orders.select(residual),
                "residual",
                list(probabilities.values()),
            )
            .join(normal_quantiles, "probability")
            .select(
                "pct", col("quantile").alias("residual_quantile"), "normal_quantile"
            )
        )
    return create_empty_table(
        spark, "pct int, residual_quantile double, normal_quantile double"
    )


def fit_formula_regression(orders: DataFrame, formula: str) -> DataFrame:
    """Fit ``formula`` on the order columns plus ``log_sales`` and return the coefficients."""
    rows = []
    with _catch_fit_errors(formula):
        rows = fit_formula(orders.withColumn("log_sales", log("sales_amount")), formula)
    return from_records(orders.sparkSession, rows, FORMULA_SCHEMA)
