"""Ridge logistic regression fitted to convergence with Newton's method.

MLlib's L-BFGS takes dozens of passes per model. With few features Newton's method needs about
seven, and those passes are shared by every fold and penalty in a grid search.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, lit

from quern.functions.arrays import to_matrix
from quern.functions.numeric import sigmoid, sum_of
from quern.operators.batches import reduce_batches
from quern.operators.metrics.classification import Measure, accuracy
from quern.operators.moments import vector_moments
from quern.runtime import materialize
from quern.sources.tables import from_records

MAX_PREAGGREGATE_FEATURES = 8
# Above this the Hessian is too large to collect; ``fit_wide_logistic`` finds the same optimum.
MAX_NEWTON_FEATURES = 512
MAX_PASSES = 60
# Convergence is quadratic, so the remaining error is roughly the square of this step size.
STEP_TOLERANCE = 1e-4


@dataclass(frozen=True)
class RidgeProblem:
    """Ridge objective: summed loss plus ``strength`` / 2 times the sum of squared weights.

    The ``held_out`` fold is excluded from the loss. With ``scaled``, each weight is multiplied by
    its feature's sample standard deviation before it is penalised.
    """

    strength: float
    held_out: int | None = None
    scaled: bool = False

    def penalties(self, stds: np.ndarray) -> np.ndarray:
        """Return the regularisation strength for each standardised feature's weight."""
        return self.strength / (np.ones_like(stds) if self.scaled else stds**2)


@dataclass(frozen=True)
class LogisticFit:
    """Fitted intercept, weights on the original feature scale, and feature standard deviations."""

    intercept: float
    weights: np.ndarray
    deviations: np.ndarray


def fit_ridge_logistic(
    df: DataFrame, features: Column, n_features: int, problems: Sequence[RidgeProblem]
) -> list[LogisticFit]:
    """Fit one model per problem. Requires a 0/1 ``label``, and ``fold`` if any fold is held out.

    With few features most rows are duplicates, so they are pre-aggregated and weighted by count.
    """
    has_folds = any(problem.held_out is not None for problem in problems)
    fold = col("fold") if has_folds else lit(0).alias("fold")
    weighted_df = df.select(features.alias("x"), "label", fold, lit(1).alias("count"))
    if n_features <= MAX_PREAGGREGATE_FEATURES:
        weighted_df = weighted_df.groupBy("x", "label", "fold").count()
    train_df = materialize(weighted_df)

    # Optimise on standardised features, with the unpenalised intercept at index 0.
    moments = vector_moments(train_df, "x", n_features, "count")
    mean, stds = moments.mean, moments.deviation
    scale = np.where(stds > 0, stds, 1.0)
    penalties = np.array([[0, *problem.penalties(scale)] for problem in problems])
    held_out = [problem.held_out for problem in problems]

    def compute_loss_terms(coefs: np.ndarray) -> np.ndarray:
        def summarize(batch: pa.RecordBatch) -> np.ndarray:
            x = np.column_stack(
                [np.ones(batch.num_rows), (to_matrix(batch["x"]) - mean) / scale]
            )
            y, folds, counts = (
                batch[name].to_numpy() for name in ("label", "fold", "count")
            )
            pairs = zip(coefs, held_out, strict=True)
            return np.array(
                [_loss_terms(x, y, counts * (folds != k), coef) for coef, k in pairs]
            )

        return reduce_batches(train_df, summarize)

    def to_original_scale(coef: np.ndarray) -> LogisticFit:
        weights = np.where(stds > 0, coef[1:] / scale, 0.0)
        return LogisticFit(float(coef[0] - weights @ mean), weights, stds)

    return [
        to_original_scale(coef) for coef in _minimize(compute_loss_terms, penalties)
    ]


def fit_wide_logistic(df: DataFrame, strength: float) -> LogisticFit:
    """Minimise the mean loss plus ``strength`` / 2 times squared scaled weights, using L-BFGS.

    Scales to any number of features, since ``features`` stays sparse and tasks return only
    gradients.
    """
    model = LogisticRegression(regParam=strength, maxIter=1000, tol=1e-11).fit(df)
    stds = df.agg(Summarizer.std(col("features"))).first()[0]
    return LogisticFit(model.intercept, model.coefficients.toArray(), stds.toArray())


@dataclass(frozen=True)
class TunedLogistic:
    """The cross-validated score of each C, the best C, and its fit on all training rows."""

    scores: dict[float, float]
    best_c: float
    fit: LogisticFit


def tune_ridge_logistic(
    train_df: DataFrame,
    features: Sequence[Column],
    grid: Sequence[float],
    folds: int,
    metric: Measure = accuracy,
) -> TunedLogistic:
    """Tune C, the inverse regularisation strength, by cross-validation on the ``fold`` column.

    Ties are broken by the smallest C.
    """
    grid = sorted(map(float, grid))
    fit_keys = [(c, fold) for c in grid for fold in [*range(folds), None]]
    problems = [RidgeProblem(1 / c, fold) for c, fold in fit_keys]
    solutions = fit_ridge_logistic(train_df, array(*features), len(features), problems)
    fits = dict(zip(fit_keys, solutions, strict=True))

    models = from_records(
        train_df.sparkSession,
        [
            (c, fold, fit.intercept, fit.weights.tolist())
            for (c, fold), fit in fits.items()
        ],
        "_c double, fold int, _intercept double, _weights array<double>",
    )
    margin = col("_intercept") + sum_of(
        x * col("_weights")[i] for i, x in enumerate(features)
    )
    scored = train_df.join(broadcast(models), "fold").withColumns(
        {"probability": sigmoid(margin), "prediction": (margin > 0).cast("int")}
    )
    by_fold = sorted(
        metric(scored, ["_c", "fold"]).select("_c", "score").dropna().collect()
    )
    scores = {
        c: float(np.mean([score for key, score in by_fold if key == c] or [0]))
        for c in grid
    }
    best_c = max(grid, key=lambda c: round(scores[c], 12))
    return TunedLogistic(scores, best_c, fits[best_c, None])


def _loss_terms(
    x: np.ndarray, y: np.ndarray, counts: np.ndarray, coef: np.ndarray
) -> np.ndarray:
    """Return the summed loss, gradient and flattened Hessian, concatenated into one array."""
    margin = x @ coef
    softplus = np.logaddexp(0, margin)
    probability = np.exp(margin - softplus)
    weighted_x = x * np.sqrt(counts * probability * (1 - probability))[:, None]
    loss = counts @ (softplus - y * margin)
    gradient = (counts * (probability - y)) @ x
    return np.concatenate([[loss], gradient, (weighted_x.T @ weighted_x).ravel()])


def _minimize(
    loss_fn: Callable[[np.ndarray], np.ndarray], penalties: np.ndarray
) -> np.ndarray:
    """Run Newton's method on all problems at once, halving any step that increases the loss."""
    size = penalties.shape[1]
    coefs = np.zeros_like(penalties)
    steps = np.zeros_like(penalties)
    best_losses = np.full(len(penalties), np.inf)
    for _ in range(MAX_PASSES):
        trial_coefs = coefs + steps
        for index, terms in enumerate(loss_fn(trial_coefs)):
            coef = trial_coefs[index]
            penalty = penalties[index]
            loss = terms[0] + penalty @ coef**2 / 2
            if loss > best_losses[index] * (1 + 1e-12):
                steps[index] /= 2
                continue
            hessian = terms[size + 1 :].reshape(size, size) + np.diag(penalty)
            steps[index] = -np.linalg.lstsq(
                hessian, terms[1 : size + 1] + penalty * coef
            )[0]
            coefs[index], best_losses[index] = coef, loss
        if np.abs(steps).max() < STEP_TOLERANCE:
            return coefs + steps
    raise ArithmeticError(
        f"logistic regression did not converge in {MAX_PASSES} passes"
    )
