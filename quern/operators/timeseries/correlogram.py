"""Autocorrelations and partial autocorrelations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    col,
    get,
    posexplode,
    sqrt,
    transform,
)

from quern.functions.arrays import to_list_array, to_matrix
from quern.functions.numeric import Z_CRITICAL_95, array_sum
from quern.operators.timeseries.series import Series, levels_and_differences


def correlogram(df: DataFrame, series: Series, lags: int = 30) -> DataFrame:
    """Compute ``acf``, its 95% Bartlett band and ``pacf`` by lag on the training data.

    Covers both levels and first differences. Either form is omitted if it is constant or has at
    most ``2 * lags`` observations.
    """
    keys = [*series.keys, "form"]
    forms = levels_and_differences(series.training_spans(df, lags + 1))
    span_values = F.slice("values", col("lead") + 1, series.span_steps)
    with_stats = series.window("form").overall(
        forms.filter(col("length") > 2 * lags),
        {
            "total": (F.sum, array_sum(span_values)),
            "low": (F.min, array_min("values")),
            "high": (F.max, array_max("values")),
        },
    )
    centred = with_stats.filter(col("low") < col("high")).withColumn(
        "values",
        transform("values", lambda value: value - col("total") / col("length")),
    )
    products = [
        F.sum(col("deviation") * get("values", col("step") - lag))
        for lag in range(lags + 1)
    ]
    correlations = (
        centred.select("*", posexplode("values").alias("step", "deviation"))
        .filter(col("step") >= col("lead"))
        .groupBy(*keys, "length")
        .agg(array(*(product / products[0] for product in products[1:])).alias("acfs"))
        .withColumn(
            "pacfs", arrow_udf(_partial_autocorrelations, "array<double>")("acfs")
        )
    )
    index = col("index")
    prior_sum_sq = array_sum(
        transform(F.slice("acfs", 1, index), lambda acf: acf * acf)
    )
    return correlations.select("*", posexplode("acfs").alias("index", "acf")).select(
        *keys,
        (index + 1).alias("lag_n"),
        "acf",
        (Z_CRITICAL_95 * sqrt((1 + 2 * prior_sum_sq) / col("length"))).alias(
            "acf_band"
        ),
        get("pacfs", index).alias("pacf"),
    )


def _partial_autocorrelations(autocorrelations: pa.Array) -> pa.Array:
    """Compute the PACF for a batch of series using the Durbin-Levinson recursion."""
    acf = to_matrix(autocorrelations)
    pacf, phi = np.empty_like(acf), acf[:, :0]
    for lag in range(acf.shape[1]):
        prior_acf = acf[:, :lag]
        error_variance = 1 - (phi * prior_acf).sum(axis=1)
        pacf[:, lag] = (
            acf[:, lag] - (phi * prior_acf[:, ::-1]).sum(axis=1)
        ) / error_variance
        current_pacf = pacf[:, lag, None]
        phi = np.hstack([phi - current_pacf * phi[:, ::-1], current_pacf])
    return to_list_array(pacf)
