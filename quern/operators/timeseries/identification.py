"""Per-series model identification: the augmented Dickey-Fuller (ADF) test and AIC lag selection.

Both compare nested regressions of increasing lag order. Each span is reduced to the R factor of
the QR decomposition of its lag matrix. These are merged into the R factor of the whole series,
whose last column yields the residual sum of squares of every nested model at once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    inline,
    lit,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quern.functions.arrays import to_rows
from quern.functions.numeric import ColumnOrName, sum_of
from quern.operators.timeseries.series import (
    Series,
    difference_spans,
    levels_and_differences,
)

MIN_TEST_LENGTH = 40
STATIONARITY_THRESHOLD = -2.86
COLLINEARITY_TOLERANCE = 1e-9
FACTORS_PER_MERGE = 32
# An R factor is serialized as its upper triangle in row-major order.
R_FACTOR_TYPE = "array<double>"

# MacKinnon (2010), test with a constant: critical values as polynomials in 1 / observations.
CRITICAL_VALUES = {
    "critical_1": (-3.43035, -6.5393, -16.786, -79.433),
    "critical_5": (-2.86154, -2.8903, -4.234, -40.040),
    "critical_10": (-2.56677, -1.5384, -2.809),
}
# MacKinnon (1994), test with a constant: the p-value's z-score as a polynomial in the test
# statistic on either side of a cutoff, and the range in which the approximation is valid.
LEFT_TAIL_COEFFICIENTS = (2.1659, 1.4412, 0.038269)
RIGHT_TAIL_COEFFICIENTS = (1.7339, 0.93202, -0.12745, -0.010368)
LOWEST_STATISTIC = -18.83
SWITCH_STATISTIC = -1.61
HIGHEST_STATISTIC = 2.74


def unit_root_test(df: DataFrame, series: Series) -> DataFrame:
    """Run the ADF test on each series' training levels and differences, selecting lags by AIC.

    Either form is omitted if it is too short or its regressions are singular or fit perfectly.
    """
    lookback, n_spans = _max_lookback_and_spans(df, series)
    return _run_adf_tests(series.training_spans(df, lookback), series, n_spans)


def select_order(df: DataFrame, series: Series, max_lags: int = 10) -> DataFrame:
    """Select each series' differencing order ``d`` for stationarity and lag order ``p`` by AIC."""
    keys = list(series.keys)
    lookback, n_spans = _max_lookback_and_spans(df, series)
    spans = series.training_spans(df, max(lookback, max_lags + 2))
    stationary_order = when(col("is_stationary"), (col("form") == "change").cast("int"))
    orders = (
        _run_adf_tests(spans, series, n_spans)
        .groupBy(*keys)
        .agg(
            coalesce(F.min(stationary_order), lit(2)).alias("d"),
            count("*").alias("forms"),
        )
        .where(col("forms") == 2)
    )

    with_constant = col("d") == 0
    factor = _apply_numpy_udf(
        _lag_r_factor, R_FACTOR_TYPE, "values", "lead", lit(max_lags), with_constant
    )
    factors = difference_spans(spans.join(orders, keys), col("d"), most=2).withColumns(
        {"factor": factor, "n_obs": col("length") - max_lags}
    )
    best = _apply_numpy_udf(
        _select_lags_by_aic, "p int, aic double", "factors", "n_obs", with_constant
    )
    return (
        _tree_aggregate_factors(factors, [*keys, "d", "n_obs"], n_spans)
        .withColumn("best", best)
        .select(*keys, "d", "best.p", "n_obs", "best.aic")
    )


def _apply_numpy_udf(func: Callable, return_type: str, *args: ColumnOrName) -> Column:
    """Apply ``func`` to each row (a span or a series), using NumPy views of the Arrow batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(list(map(func, *map(to_rows, columns))), arrow_type)

    return arrow_udf(process_batch, return_type)(*args)


def _max_adf_lags(length: Column) -> Column:
    return ceil(12 * (length / 100) ** 0.25).cast("int")


def _max_lookback_and_spans(df: DataFrame, series: Series) -> tuple[int, int]:
    """Return the ADF lookback for the longest series and the maximum span count of any series."""
    span = series.span_number(df)
    sizes = df.groupBy(*series.keys).agg(
        count("*").alias("rows"), (F.max(span) - F.min(span) + 1).alias("spans")
    )
    lags, n_spans = sizes.agg(_max_adf_lags(F.max("rows")), F.max("spans")).first()
    return (lags or 0) + 2, n_spans or 0


def _tree_aggregate_factors(
    spans: DataFrame, keys: Sequence[str], n_spans: int, *extra_aggs: Column
) -> DataFrame:
    """Tree-aggregate each series' R factors into a short ``factors`` array, plus ``extra_aggs``."""
    collected = sort_array(collect_list("factor"))
    while n_spans > FACTORS_PER_MERGE:
        merged = _apply_numpy_udf(
            _merge_and_pack_factors, R_FACTOR_TYPE, collected
        ).alias("factor")
        parent_span = floor(col("span") / FACTORS_PER_MERGE).alias("span")
        spans = spans.groupBy(*keys, parent_span).agg(merged, *extra_aggs)
        n_spans /= FACTORS_PER_MERGE
    return spans.groupBy(*keys).agg(collected.alias("factors"), *extra_aggs)


def _run_adf_tests(spans: DataFrame, series: Series, n_spans: int) -> DataFrame:
    keys, lags = [*series.keys, "form"], col("lags")
    factors = (
        levels_and_differences(spans)
        .where(col("length") >= MIN_TEST_LENGTH)
        .withColumn("lags", _max_adf_lags(col("length")))
        .withColumn(
            "factor",
            _apply_numpy_udf(_adf_r_factor, R_FACTOR_TYPE, "values", "lead", lags),
        )
        .withColumn(
            "opening", when(col("lead") <= lags, F.slice("values", 1, lags + 1))
        )
    )
    schema = "array<struct<lags_used: int, statistic: double, p_value: double>>"
    results = (
        _tree_aggregate_factors(
            factors,
            [*keys, "length", "lags"],
            n_spans,
            F.max("opening").alias("opening"),
        )
        .select(
            "*",
            inline(
                _apply_numpy_udf(
                    _adf_result, schema, "factors", "opening", "length", lags
                )
            ),
        )
        .withColumn("n_obs", col("length") - 1 - col("lags_used"))
    )
    critical_values = (
        sum_of(coef / col("n_obs") ** power for power, coef in enumerate(coefs)).alias(
            name
        )
        for name, coefs in CRITICAL_VALUES.items()
    )
    is_stationary = (col("statistic") < STATIONARITY_THRESHOLD).alias("is_stationary")
    return results.select(
        *keys,
        "lags_used",
        "n_obs",
        "statistic",
        is_stationary,
        "p_value",
        *critical_values,
    )


def _lag_matrix(values: np.ndarray, lead: int, lookback: int) -> np.ndarray:
    """Build a matrix whose rows hold a value followed by its ``lookback`` lags, newest first.

    The ``lead`` overlap values and values with incomplete history do not get their own rows.
    """
    usable = np.asarray(values[max(lead - lookback, 0) :], dtype=float)
    if len(usable) <= lookback:
        return np.empty((0, lookback + 1))
    return sliding_window_view(usable, lookback + 1)[:, ::-1]


def _adf_matrix(values: np.ndarray, lead: int, lags: int) -> np.ndarray:
    """Build the ADF matrix: constant, lagged level, lagged differences and current difference."""
    levels = _lag_matrix(values, lead, lags + 1)
    diffs = levels[:, :-1] - levels[:, 1:]
    return np.column_stack(
        [np.ones(len(levels)), levels[:, 1], diffs[:, 1:], diffs[:, 0]]
    )


def _adf_r_factor(values: np.ndarray, lead: int, lags: int) -> np.ndarray:
    return _packed_r_factor(_adf_matrix(values, lead, lags))


def _lag_r_factor(
    values: np.ndarray, lead: int, lags: int, constant: bool
) -> np.ndarray:
    lagged = _lag_matrix(values, lead, lags)
    matrix = np.column_stack(
        [np.ones((len(lagged), int(constant))), lagged[:, 1:], lagged[:, 0]]
    )
    return _packed_r_factor(matrix)


def _packed_r_factor(matrix: np.ndarray) -> np.ndarray:
    return _square_r_factor(matrix)[_upper_triangle_mask(matrix.shape[1])]


def _square_r_factor(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.vstack([matrix, np.zeros((matrix.shape[1],) * 2)]), mode="r")


def _upper_triangle_mask(width: int) -> np.ndarray:
    return np.tri(width, dtype=bool).T


def _stack_factors(factors: list[np.ndarray]) -> np.ndarray:
    """Unpack and stack R factors into a matrix with the same R factor as all their source rows."""
    width = math.isqrt(2 * len(factors[0]))
    unpacked = np.zeros((len(factors), width, width))
    unpacked[:, _upper_triangle_mask(width)] = factors
    return unpacked.reshape(-1, width)


def _merge_factors(factors: list[np.ndarray]) -> np.ndarray:
    return _square_r_factor(_stack_factors(factors))


def _merge_and_pack_factors(factors: list[np.ndarray]) -> np.ndarray:
    return _packed_r_factor(_stack_factors(factors))


def _fit_scores(factor: np.ndarray, n_obs: int) -> np.ndarray:
    """Return ``n ln(RSS / n)`` for the nested models using the first 1, 2, ... columns.

    Singular and perfect fits score infinity.
    """
    tolerance = COLLINEARITY_TOLERANCE * np.linalg.norm(factor, axis=0)
    full_rank = np.logical_and.accumulate(np.abs(np.diag(factor)) > tolerance)[:-1]
    rss = np.cumsum(factor[:0:-1, -1] ** 2)[::-1]
    return n_obs * np.log(
        np.where(full_rank & (rss > tolerance[-1] ** 2), rss, np.inf) / n_obs
    )


def _select_lags_by_aic(factors: list[np.ndarray], n_obs: int, constant: bool) -> tuple:
    if n_obs <= 0:
        return None, None
    scores = _fit_scores(_merge_factors(factors), n_obs)[int(constant) :]
    aic = scores + 2 * np.arange(1, len(scores) + 1)
    return (
        (int(aic.argmin()) + 1, float(aic.min()))
        if np.isfinite(aic.min())
        else (None, None)
    )


def _adf_result(
    factors: list[np.ndarray], opening: np.ndarray, length: int, lags: int
) -> list:
    factor = _merge_factors(factors)
    aic = _fit_scores(factor, length - 1 - lags)[1:] + 2 * np.arange(lags + 1)
    if not np.isfinite(aic).all():
        return []
    best_lag = int(aic.argmin())
    # With fewer lags, the initial rows of the series become usable too. Move the lagged level to
    # the last predictor column so that its t-statistic can be read directly from the R factor.
    matrix = np.vstack(
        [factor[:, [*range(best_lag + 2), -1]], _adf_matrix(opening, 0, best_lag)]
    )
    refit = np.linalg.qr(matrix[:, [0, *range(2, best_lag + 2), 1, -1]], mode="r")
    residual_scale = abs(refit[-1, -1]) / math.sqrt(
        length - 1 - best_lag - (best_lag + 2)
    )
    statistic = float(np.sign(refit[-2, -2]) * refit[-2, -1] / residual_scale)
    return [(best_lag, statistic, _p_value(statistic))]


def _p_value(statistic: float) -> float:
    if not LOWEST_STATISTIC <= statistic <= HIGHEST_STATISTIC:
        return float(statistic > HIGHEST_STATISTIC)
    coefs = (
        LEFT_TAIL_COEFFICIENTS
        if statistic <= SWITCH_STATISTIC
        else RIGHT_TAIL_COEFFICIENTS
    )
    z_score = sum(coef * statistic**power for power, coef in enumerate(coefs))
    return math.erfc(-z_score / math.sqrt(2)) / 2
