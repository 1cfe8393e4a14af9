"""Autoregressive forecasting on differenced series, backtesting and sliding-window regression."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    array_repeat,
    arrow_udf,
    col,
    explode,
    greatest,
    lit,
    max_by,
    reverse,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from quern.functions.arrays import to_list_array, to_matrix, to_rows
from quern.functions.numeric import array_sum, dot, sum_of
from quern.operators.timeseries.features import (
    build_input_windows,
    lagged_differences,
    lagged_values,
)
from quern.operators.timeseries.series import Series, lagged
from quern.runtime import with_computed_columns

MIN_OBSERVATIONS = 20
SINGULARITY_TOLERANCE = 1e-12


def fit_autoregression(
    df: DataFrame, series: Series, lags: int = 5, differences: int = 1
) -> DataFrame:
    """Fit ARIMA(lags, differences, 0) to each series by regressing differences on their lags.

    Returns ``n_obs``, the coefficients ``phi`` (most recent lag first), ``residual_variance`` and
    the one-step-ahead ``forecast``. Series too short for a unique fit are omitted.
    """
    return _fit_with_latest_state(df, series, lags, differences).drop("latest")


def forecast_ahead(
    df: DataFrame, series: Series, steps: int, lags: int = 5
) -> DataFrame:
    """Return each series' ``forecast`` and ``std_error`` for every ``horizon`` up to ``steps``.

    Applies the ``fit_autoregression`` model recursively to first differences, using predictions
    in place of unobserved lags. The series' order column holds its last observed position.
    """
    if steps < 1:
        raise ValueError("steps must be positive")

    def prepend_next(history: Column, constant: float) -> Column:
        predicted = sum_of(col("phi")[lag] * history[lag] for lag in range(lags))
        return array_prepend(history, constant + predicted)

    def forecast_path(history: Column, constant: float) -> Column:
        horizons = sequence(lit(1), lit(steps))
        newest_first = aggregate(
            horizons, history, lambda acc, _: prepend_next(acc, constant)
        )
        return reverse(F.slice(newest_first, 1, steps))

    paths = {
        "changes": forecast_path(
            array(*(f"latest.change{lag}" for lag in range(lags))), 0.0
        ),
        "echoes": forecast_path(array_repeat(lit(0.0), lags), 1.0),
    }
    diffs, psi_weights = (F.slice(path, 1, col("horizon")) for path in paths)
    variance = col("residual_variance") * array_sum(
        transform(psi_weights, lambda x: x * x)
    )
    return (
        with_computed_columns(
            _fit_with_latest_state(df, series, lags, differences=1), paths
        )
        .withColumn("horizon", explode(sequence(lit(1), lit(steps))))
        .select(
            *series.keys,
            "horizon",
            f"latest.{series.order}",
            (col("latest.base") + array_sum(diffs)).alias("forecast"),
            sqrt(variance).alias("std_error"),
        )
    )


def _fit_with_latest_state(
    df: DataFrame, series: Series, lags: int, differences: int
) -> DataFrame:
    """Return ``fit_autoregression`` columns plus the ``latest`` row's position and differences."""
    base = _naive_forecast(lagged_values(series, differences), differences).alias(
        "base"
    )
    latest = struct(series.order, base, *(f"change{lag}" for lag in range(lags)))
    sums = (
        _with_differences(
            series.spans(df, lags + differences), series, lags, differences
        )
        .groupBy(*series.keys)
        .agg(
            *(
                F.sum(product).alias(name)
                for name, product in _cross_products(lags).items()
            ),
            max_by(latest, series.order).alias("latest"),
        )
    )
    rss = col("product0_0") - _ar_weighted_sum(
        f"product0_{lag + 1}" for lag in range(lags)
    )
    next_diff = _ar_weighted_sum(f"latest.change{lag}" for lag in range(lags))
    return (
        sums.withColumn("phi", _solve_coefficients(lags))
        .filter(col("phi").isNotNull())
        .select(
            *series.keys,
            "n_obs",
            "phi",
            "latest",
            (greatest(rss, lit(0.0)) / col("n_obs")).alias("residual_variance"),
            (col("latest.base") + next_diff).alias("forecast"),
        )
    )


def rolling_backtest(
    df: DataFrame, series: Series, lags: int = 5, differences: int = 1
) -> DataFrame:
    """Backtest the autoregressive model, refitting on all rows preceding each test row.

    Returns ``actual`` and ``forecast`` per test row. The forecast is ``base`` plus the predicted
    difference, or null if there is no unique fit yet.

    A fit needs only sums of cross products, so cumulative sums provide every refit in one pass
    and the fits are solved in parallel. Training rows are pre-aggregated per span, so only test
    rows go through the window function.
    """
    spans = series.spans(df, lags + differences)
    window = series.window()
    test_rows = _with_differences(spans, series, lags, differences).filter("is_test")
    preceding_rows = window.inside_part.rowsBetween(Window.unboundedPreceding, -1)
    sums = {
        name: col("carried")[i] + zeroifnull(F.sum(product).over(preceding_rows))
        for i, (name, product) in enumerate(_cross_products(lags).items())
    }
    predicted_diff = _ar_weighted_sum(f"change{lag + 1}" for lag in range(lags))
    return (
        window.attach(
            test_rows, _cumulative_cross_products(spans, series, lags, differences)
        )
        .withColumns(sums)
        .withColumn("phi", _solve_coefficients(lags))
        .select(
            *series.keys,
            "span",
            series.order,
            "base",
            col(series.value).alias("actual"),
            (col("base") + predicted_diff).alias("forecast"),
        )
    )


def window_forecast(
    df: DataFrame, series: Series, width: int = 60, regressor: Estimator | None = None
) -> DataFrame:
    """Return ``actual`` and ``forecast`` per test row, using the preceding ``width`` values.

    A single MLlib regressor, linear by default, is fitted on the scaled training windows of all
    series. Inputs and target are relative to the window's last value, so accuracy does not degrade
    when a series moves outside its training range. Series without a training window are omitted.
    """
    last = col("inputs")[width - 1]
    offsets = transform(F.slice("inputs", 1, width - 1), lambda value: value - last)
    windows = build_input_windows(df, series, width).filter(
        col("training_length") > width
    )
    examples = windows.withColumns(
        {"features": array_to_vector(offsets), "label": col("target") - last}
    )
    if examples.isEmpty():
        predictions = examples.withColumn("prediction", col("label"))
    else:
        estimator = regressor or LinearRegression(solver="normal", fitIntercept=False)
        model = estimator.fit(examples.filter(~col("is_test")))
        predictions = model.transform(examples.filter("is_test"))
    return predictions.select(
        *series.keys,
        series.order,
        col(series.value).alias("actual"),
        (col("low") + (last + col("prediction")) * col("scale")).alias("forecast"),
    )


def _with_differences(
    spans: DataFrame, series: Series, lags: int, differences: int
) -> DataFrame:
    """Return observations with the difference ``change0``, its lags and naive forecast ``base``."""
    diffs = lagged_differences(series, lags + 1, differences)
    base = _naive_forecast(
        [lagged(steps + 1) for steps in range(differences)], differences
    )
    return series.observations(spans, lags + differences).withColumns(
        {"base": base} | {f"change{lag}": diff for lag, diff in enumerate(diffs)}
    )


def _naive_forecast(history: Sequence[Column], differences: int) -> Column:
    """Predict the next value from ``history`` (newest first), assuming the next difference is 0."""
    weights = [
        (-1) ** step * math.comb(differences, step + 1) for step in range(differences)
    ]
    return dot(history[:differences], weights)


def _ar_weighted_sum(columns: Iterable[str]) -> Column:
    return sum_of(col("phi")[index] * col(name) for index, name in enumerate(columns))


def _cross_products(lags: int) -> dict[str, Column]:
    """Return each row's contribution to the normal equations, ignoring rows with missing lags."""
    has_all_lags = col(f"change{lags}").isNotNull()
    return {"n_obs": has_all_lags.cast("bigint")} | {
        f"product{a}_{b}": when(has_all_lags, col(f"change{a}") * col(f"change{b}"))
        for a, b in combinations_with_replacement(range(lags + 1), 2)
    }


def _cumulative_cross_products(
    spans: DataFrame, series: Series, lags: int, differences: int
) -> DataFrame:
    """Sum ``_cross_products`` over all rows preceding each span's test rows, as ``carried``."""
    upper_indices = np.triu_indices(lags + 1)

    def sum_products(values: np.ndarray) -> np.ndarray:
        diffs = np.diff(values, differences)
        lag_matrix = diffs[np.arange(lags, len(diffs))[:, None] - np.arange(lags + 1)]
        return np.append(len(lag_matrix), (lag_matrix.T @ lag_matrix)[upper_indices])

    @arrow_udf("array<double>")
    def sum_products_udf(values: pa.Array) -> pa.Array:
        return pa.array(map(sum_products, to_rows(values)), pa.list_(pa.float64()))

    values = col("values").cast("array<double>")
    training = F.slice(values, 1, col("lead") + col("n_training"))
    sums = spans.withColumns(
        {"whole": sum_products_udf(values), "training": sum_products_udf(training)}
    )
    preceding_spans = series.window().earlier_parts
    cumulative_sums = (
        zeroifnull(F.sum(col("whole")[i]).over(preceding_spans)) + col("training")[i]
        for i in range(1 + len(upper_indices[0]))
    )
    return sums.select(*series.keys, "span", array(*cumulative_sums).alias("carried"))


def _solve_coefficients(lags: int) -> Column:
    """Solve the normal equations in batches, returning null where there is no unique fit."""

    def solve(sums: pa.Array) -> pa.Array:
        packed = np.nan_to_num(to_matrix(sums))
        products = np.empty((len(packed), lags + 1, lags + 1))
        a, b = np.triu_indices(lags + 1)
        products[:, a, b] = products[:, b, a] = packed[:, 1:]
        gram = products[:, 1:, 1:]
        moments = products[:, 1:, :1]
        norms = np.sqrt(np.diagonal(gram, axis1=1, axis2=2)).clip(min=1e-150)
        eigenvalues = np.linalg.eigvalsh(gram / norms[:, :, None] / norms[:, None, :])
        is_invalid = (packed[:, 0] < MIN_OBSERVATIONS) | (
            eigenvalues[:, 0] < SINGULARITY_TOLERANCE
        )
        gram[is_invalid] = np.eye(lags)
        return to_list_array(
            np.linalg.solve(gram, moments)[:, :, 0], is_null=is_invalid
        )

    return arrow_udf(solve, "array<double>")(array(*_cross_products(lags)))
