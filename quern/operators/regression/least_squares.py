"""Ordinary least squares (OLS) in one aggregation, with per-row results as column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, when

from quern.functions.numeric import clip, dot, sum_of
from quern.functions.tails import t_critical, t_p_value, t_p_value_column
from quern.operators.moments import Moments, column_moments

# Variance ratios at or below this threshold are treated as floating-point error.
SINGULARITY_TOLERANCE = 1e-12

COEFFICIENT_SCHEMA = """term string, n bigint, estimate double, std_error double, t_value double,
    p_value double, ci_low double, ci_high double"""
STATISTICS_SCHEMA = """k int, n bigint, rss double, ess double, tss double, r2 double,
    adj_r2 double, f_statistic double, aic double"""


class ModelFitError(ValueError):
    """The model has no unique solution, or its standard errors cannot be estimated."""


def solve(moments: Moments, fit_intercept: bool = True) -> tuple[float, np.ndarray]:
    """Regress the last column on the others and return the intercept and slopes."""
    gram = moments.scatter
    if not fit_intercept:
        gram = gram + moments.n * np.outer(moments.mean, moments.mean)
    whitener = _whitening_matrix(gram[:-1, :-1])
    slopes = whitener.T @ (whitener @ gram[:-1, -1])
    return (
        float(moments.mean[-1] - slopes @ moments.mean[:-1]) if fit_intercept else 0.0
    ), slopes


@dataclass(frozen=True)
class LinearFit:
    """An OLS fit of ``target`` on ``predictors``, with an intercept and non-zero residuals."""

    target: str
    predictors: Sequence[str]
    moments: Moments
    intercept: float
    slopes: np.ndarray
    rss: float

    @classmethod
    def of(cls, df: DataFrame, target: str, predictors: Sequence[str]) -> LinearFit:
        """Fit on ``df``, which must have no missing values. Raises ``ModelFitError`` on failure."""
        return cls.from_moments(
            column_moments(df, [*predictors, target]), target, predictors
        )

    @classmethod
    def from_moments(
        cls, moments: Moments, target: str, predictors: Sequence[str]
    ) -> LinearFit:
        """Fit from precomputed moments, with the predictors first and the target last."""
        if moments.n <= len(predictors) + 1:
            raise ModelFitError(
                f"{moments.n} rows are too few for {len(predictors) + 1} coefficients"
            )
        intercept, slopes = solve(moments)
        rss = float(moments.scatter[-1, -1] - slopes @ moments.scatter[:-1, -1])
        if rss <= SINGULARITY_TOLERANCE * moments.scatter[-1, -1]:
            raise ModelFitError("the fit is exact and leaves no residuals")
        return cls(target, predictors, moments, intercept, slopes, rss)

    @property
    def degrees(self) -> int:
        """The residual degrees of freedom."""
        return self.moments.n - len(self.predictors) - 1

    @property
    def variance(self) -> float:
        """The unbiased estimate of the residual variance."""
        return self.rss / self.degrees

    def fitted(self) -> Column:
        """Return the predicted value for each row."""
        return dot(self.predictors, self.slopes) + self.intercept

    def residual(self) -> Column:
        """Return the target minus the fitted value."""
        return col(self.target) - self.fitted()

    def leverage(self) -> Column:
        """Return each row's diagonal entry of the hat matrix."""
        means = zip(self.predictors, self.moments.mean[:-1].tolist(), strict=True)
        centered = [col(name) - mean for name, mean in means]
        whitener = _whitening_matrix(self.moments.scatter[:-1, :-1])
        return 1 / self.moments.n + sum_of(
            dot(centered, axis) ** 2 for axis in whitener
        )

    def coefficients(self) -> list[tuple]:
        """Return ``COEFFICIENT_SCHEMA`` rows: estimates, t-tests and 95% confidence intervals."""
        whitener = _whitening_matrix(self.moments.scatter[:-1, :-1])
        n = self.moments.n
        origin_leverage = 1 / n + np.sum((whitener @ self.moments.mean[:-1]) ** 2)
        std_errs = np.sqrt(
            np.append(origin_leverage, np.sum(whitener**2, axis=0)) * self.variance
        )
        estimates = np.append(self.intercept, self.slopes)
        t_values = estimates / std_errs
        margins = t_critical(0.05, self.degrees) * std_errs
        p_values = t_p_value(t_values, self.degrees)
        table = [
            estimates,
            std_errs,
            t_values,
            p_values,
            estimates - margins,
            estimates + margins,
        ]
        terms = zip(["intercept", *self.predictors], *table, strict=True)
        return [(term, n, *stats) for term, *stats in terms]

    def statistics(self) -> dict[str, float]:
        """Return ``STATISTICS_SCHEMA`` values by name. The AIC penalty counts only coefficients."""
        k = len(self.predictors)
        n = self.moments.n
        tss = float(self.moments.scatter[-1, -1])
        ess = tss - self.rss
        return {
            "k": k,
            "n": n,
            "rss": self.rss,
            "ess": ess,
            "tss": tss,
            "r2": ess / tss,
            "adj_r2": 1 - self.variance / (tss / (n - 1)),
            "f_statistic": ess / k / self.variance,
            "aic": n * (math.log(2 * math.pi * self.rss / n) + 1) + 2 * (k + 1),
        }

    def partial_f(self, reduced: LinearFit) -> float:
        """Return the partial F statistic comparing this model with the nested ``reduced`` model."""
        n_added = len(self.predictors) - len(reduced.predictors)
        return (reduced.rss - self.rss) / n_added / self.variance

    def with_influence(self, df: DataFrame) -> DataFrame:
        """Add ``fitted``, ``residual``, ``leverage``, ``pearson`` and the outlier test columns.

        ``studentized`` is the externally studentized residual, or null if the leave-one-out fit is
        degenerate. ``p_value`` and ``bonferroni_p`` are its raw and Bonferroni-adjusted p-values.
        """
        residual = col("residual")
        one_minus_h = 1 - col("leverage")
        loo_rss = when(
            one_minus_h > SINGULARITY_TOLERANCE, self.rss - residual**2 / one_minus_h
        )
        loo_dof = max(self.degrees - 1, 1)
        is_defined = (loo_rss > SINGULARITY_TOLERANCE * self.rss) & lit(
            self.degrees > 1
        )
        studentized = when(is_defined, residual / sqrt(loo_rss / loo_dof * one_minus_h))
        exprs = {
            "fitted": self.fitted(),
            "residual": self.residual(),
            "leverage": self.leverage(),
        }
        return (
            df.withColumns(exprs)
            .withColumn("pearson", residual / math.sqrt(self.variance))
            .withColumn("studentized", studentized)
            .withColumn("p_value", t_p_value_column("studentized", loo_dof))
            .withColumn("bonferroni_p", clip(self.moments.n * col("p_value"), 0, 1))
        )

    def without_outliers(
        self, df: DataFrame, threshold: float = 3, max_leverage: float = 1
    ) -> DataFrame:
        """Keep rows where ``abs(studentized) < threshold`` and ``leverage <= max_leverage``."""
        is_inlier = (F.abs("studentized") < threshold) & (
            col("leverage") <= max_leverage
        )
        return self.with_influence(df).filter(is_inlier).select(*df.columns)


def _whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Return W such that W'W is the inverse of the Gram matrix, computed on unit-norm predictors."""
    norms = np.sqrt(np.diag(gram))
    if norms.all():
        eigvals, eigvecs = np.linalg.eigh(gram / np.outer(norms, norms))
        if eigvals[0] > SINGULARITY_TOLERANCE:
            return (eigvecs / np.sqrt(eigvals)).T / norms
    raise ModelFitError("the predictors are collinear or constant")
