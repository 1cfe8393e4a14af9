"""Test that optimized model tuning and explanation match naive refitting and rescoring."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit
from quern.operators.classification.explain import dependence_grid, forest_dependence
from quern.operators.classification.logistic import tune_ridge_logistic
from quern.operators.regression.formula import fit_formula
from quern.operators.regression.least_squares import LinearFit, ModelFitError
from quern.sources.tables import from_records
from tests.brute_force import fit_ridge_logistic, sigmoid

RNG = np.random.default_rng(6)
X = RNG.normal(size=(300, 2))
LABELS = (X[:, 0] + X[:, 1] ** 2 + RNG.normal(size=300) > 1).astype(int)
FOLDS = np.arange(300) % 2


@pytest.fixture(scope="module")
def records(spark):
    rows = [(n, *X[n], "abc"[n % 3], LABELS[n], FOLDS[n]) for n in range(300)]
    return from_records(
        spark, rows, "id int, x double, y double, kind string, label int, fold int"
    )


def reference_boosted_probabilities(split_masks, labels, is_training, settings):
    """Fit gradient-boosted trees one node at a time and return the predicted probabilities."""

    def score_node(mask):
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + 1)

    def compute_leaf_values(mask, depth):
        splits = (
            [(mask & condition, mask & ~condition) for condition in split_masks.T]
            if depth
            else []
        )
        valid_splits = [
            split
            for split in splits
            if min(hessians[child].sum() for child in split) >= 1
        ]
        best_split = max(
            valid_splits, key=lambda split: sum(map(score_node, split)), default=()
        )
        if sum(map(score_node, best_split)) > score_node(mask):
            return sum(compute_leaf_values(child, depth - 1) for child in best_split)
        return mask * gradients[mask].sum() / (hessians[mask].sum() + 1)

    p = np.full(len(labels), 0.5)
    for _ in range(settings.trees):
        gradients, hessians = (labels - p) * is_training, p * (1 - p) * is_training
        p = 1 / (
            1
            + (1 / p - 1)
            * np.exp(-settings.rate * compute_leaf_values(p > 0, settings.depth))
        )
    return p


def test_logistic_cv_scores_match_per_fold_refits(records):
    def compute_fold_accuracy(c, fold):
        is_held_out = FOLDS == fold
        model = fit_ridge_logistic(
            X[~is_held_out], LABELS[~is_held_out], np.ones(2) / c
        )
        return np.mean((sigmoid(model, X[is_held_out]) > 0.5) == LABELS[is_held_out])

    tuned = tune_ridge_logistic(records, [col("x"), col("y")], [0.001, 10], folds=2)
    expected = {
        c: np.mean([compute_fold_accuracy(c, fold) for fold in (0, 1)])
        for c in (0.001, 10)
    }
    assert tuned.scores == pytest.approx(expected)


def test_logistic_tuning_handles_single_positive_and_constant_feature(records):
    single_positive_df = records.withColumn("label", (col("id") == 0).cast("int"))
    fit = tune_ridge_logistic(
        single_positive_df, [col("x"), lit(0.1)], [1.0], folds=2
    ).fit
    expected = fit_ridge_logistic(X[:, :1], np.arange(300) == 0, [1.0])
    assert [fit.intercept, *fit.weights] == pytest.approx([*expected, 0], abs=1e-8)


def test_dependence_grid_is_evenly_spaced_for_high_cardinality_feature(records):
    expected = np.linspace(*np.percentile(X[:, 0], [5, 95]), 100)
    assert dependence_grid(records, "x") == pytest.approx(expected)


def test_formula_with_intercept_and_interaction(records):
    noiseless_df = records.withColumn("z", expr("2 + 3 * x * y - if(kind = 'a', 1, 0)"))
    estimates = {
        term: estimate
        for term, estimate, _ in fit_formula(noiseless_df, "z ~ kind + x:y")
    }
    expected = {"intercept": 2, "kind=a": -1, "kind=b": 0, "x:y": 3}
    assert estimates == pytest.approx(expected, abs=1e-9)


def test_least_squares_is_numerically_stable_with_large_offset(records):
    fit = LinearFit.of(records.withColumn("x", col("x") + 1e8), "y", ["x"])
    assert fit.slopes[0] == pytest.approx(np.polyfit(X[:, 0], X[:, 1], 1)[0], rel=1e-5)
    with pytest.raises(ModelFitError, match="exact"):
        LinearFit.of(records.withColumn("y", 0.1 * col("x") + 3), "y", ["x"])


def test_studentized_residual_is_null_when_leverage_is_one(records):
    indicator_df = records.withColumn("only", (col("id") == 0).cast("int"))
    influence_df = LinearFit.of(indicator_df, "y", ["x", "only"]).with_influence(
        indicator_df
    )
    [row] = influence_df.filter("studentized IS NULL").collect()
    assert (row.id, row.leverage, row.bonferroni_p) == (0, pytest.approx(1), None)
