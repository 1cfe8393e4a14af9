"""Tail probabilities of the Student's t and F distributions, which Spark SQL does not provide."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

NORMAL_APPROX_DOF = 10_000
MAX_FRACTION_TERMS = 10_000


def t_p_value(t: np.ndarray | float, dof: int) -> np.ndarray:
    """Compute the two-sided p-value of a t-statistic with ``dof`` degrees of freedom."""
    t_squared = np.square(np.asarray(t, dtype=float))
    if dof < NORMAL_APPROX_DOF:
        return f_tail(t_squared, 1, dof)
    # Hill's (1970) transformation to a z-score; the omitted terms are negligible here.
    y = (dof - 0.5) * np.log1p(t_squared / dof)
    z_score = np.sqrt(y) * (1 + (y + 3) / (48 * (dof - 0.5) ** 2))
    return np.vectorize(math.erfc, otypes=[float])(z_score / math.sqrt(2))


def f_tail(f: np.ndarray | float, model_dof: int, residual_dof: int) -> np.ndarray:
    """Compute an F-statistic's upper-tail probability via the regularised incomplete beta function."""
    odds = np.asarray(f, dtype=float).clip(1e-290, 1e290) * model_dof / residual_dof
    a, b = residual_dof / 2, model_dof / 2
    prefactor = np.exp(b * np.log(odds) - (a + b) * np.log1p(odds) - _log_beta(a, b))
    # The continued fraction converges on one side of the mean; use symmetry for the other side.
    use_direct = odds * (a + 1) > b + 1
    shape_a = np.where(use_direct, a, b)
    shape_b = np.where(use_direct, b, a)
    prob = (
        prefactor
        / shape_a
        * _beta_continued_fraction(
            np.where(use_direct, 1.0, odds) / (1 + odds), shape_a, shape_b
        )
    )
    return np.where(use_direct, prob, 1 - prob)


def t_critical(alpha: float, dof: int) -> float:
    """Find the two-sided critical t-value for significance level ``alpha`` by bisection."""
    low, high = 0.0, 1 / alpha
    while high - low > 1e-13 * high:
        middle = (low + high) / 2
        low, high = (middle, high) if t_p_value(middle, dof) > alpha else (low, middle)
    return high


def t_p_value_column(t: Column | str, dof: int) -> Column:
    """Apply ``t_p_value`` to a column with a vectorized Arrow UDF, preserving nulls."""

    def compute_p_values(t_values: pa.Array) -> pa.Array:
        is_null = t_values.is_null().to_numpy(zero_copy_only=False)
        return pa.array(
            t_p_value(t_values.fill_null(0.0).to_numpy(), dof), mask=is_null
        )

    return arrow_udf(compute_p_values, "double")(t)


def _log_beta(a: float, b: float) -> float:
    if a < 1e6:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    # Use Stirling's series to avoid catastrophic cancellation between large log-gamma values.
    return math.lgamma(b) + b - b * math.log(a + b) - (a - 0.5) * math.log1p(b / a)


def _beta_continued_fraction(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Evaluate the incomplete beta continued fraction (DLMF 8.17.22) using Lentz's method."""
    value = np.ones_like(x)
    c = np.ones_like(x)
    d = np.zeros_like(x)
    for index in range(1, MAX_FRACTION_TERMS):
        m = index // 2
        numerator = -(a + m) * (a + b + m) if index % 2 else m * (b - m)
        term = numerator * x / ((a + index - 1) * (a + index))
        c, d = 1 + term / c, 1 / (1 + term * d)
        value = value * c * d
        if index % 2 and np.all(np.abs(c * d - 1) < 1e-13):
            break
    return 1 / value
