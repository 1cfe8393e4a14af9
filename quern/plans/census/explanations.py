"""Model explainability for the income classifiers. Each function takes labelled records."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, zeroifnull

from quern.functions.numeric import dot, sigmoid
from quern.functions.seeded import DEFAULT_SEED
from quern.operators.classification import explain
from quern.operators.classification.encoding import FeatureEncoding, training_examples
from quern.operators.classification.linear_scorer import LinearScorer
from quern.operators.classification.logistic import (
    MAX_NEWTON_FEATURES,
    LogisticFit,
    RidgeProblem,
    fit_ridge_logistic,
    fit_wide_logistic,
)
from quern.operators.classification.models import EVEN_ODDS, fit_models, in_large_tasks
from quern.operators.grids import build_uniform_grid
from quern.operators.splits import random_split
from quern.plans.census.classifiers import TEST_SHARE, large_forest
from quern.plans.census.records import fit_encoding, has_both_labels
from quern.runtime import run_in_parallel, ensure_min_partitions
from quern.sources.tables import create_empty_table, from_records

# L2 penalty on the scaled weights, relative to the mean loss.
RIDGE_PENALTY = 0.005
SURFACE_MARGIN = 0.5

WEIGHT_SCHEMA = "feature string, weight double, scaled_weight double, place int"
IMPORTANCE_SCHEMA = (
    "model string, feature string, importance double, spread double, place int"
)
LEAF_SCHEMA = """leaf_id int, conditions array<string>, n_rows bigint, n_positive bigint,
    prediction int"""
DEPENDENCE_SCHEMA = (
    "point int, {column} double, logistic_mean double, forest_mean double"
)
SURFACE_SCHEMA = "i int, j int, x double, y double, probability double, prediction int"


def fit_income_scorer(
    labelled_df: DataFrame, encoding: FeatureEncoding
) -> LinearScorer:
    """Fit a regularised logistic model on all features, with the positive rate as its threshold."""
    model, positive_rate = _fit_ridge_model(labelled_df, encoding)
    if model is None:
        return LinearScorer(encoding, [0.0] * len(encoding.names), None, positive_rate)
    return LinearScorer(
        encoding, model.weights.tolist(), model.intercept, positive_rate
    )


def logistic_weights(labelled_df: DataFrame) -> DataFrame:
    """Return the logistic model's intercept and feature weights, ranked by magnitude."""
    encoding, rows = fit_encoding(labelled_df), []
    model, _ = _fit_ridge_model(labelled_df, encoding)
    if model is not None:
        weights = zip(
            encoding.names, model.weights, model.weights * model.deviations, strict=True
        )
        sorted_weights = sorted(weights, key=lambda row: (-abs(row[1]), row[0]))
        rows = [
            ("intercept", model.intercept, None, None),
            *_with_ranks(sorted_weights),
        ]
    return from_records(labelled_df.sparkSession, rows, WEIGHT_SCHEMA)


def feature_importance(labelled_df: DataFrame) -> DataFrame:
    """Return feature importances from small random forest and gradient-boosted tree models."""
    encoding = fit_encoding(labelled_df)
    train_df = random_split(labelled_df, "person_id", TEST_SHARE).filter(
        ~col("is_test")
    )
    examples = training_examples(train_df, encoding, "person_id")
    estimators = {
        "forest": RandomForestClassifier(numTrees=10, seed=DEFAULT_SEED),
        "boosted": GBTClassifier(maxIter=10, seed=DEFAULT_SEED),
    }
    models = {} if examples.isEmpty() else fit_models(estimators, examples)
    rows = [
        (name, *row)
        for name, model in models.items()
        for row in _with_ranks(explain.feature_importances(model, encoding.names))
    ]
    return from_records(labelled_df.sparkSession, rows, IMPORTANCE_SCHEMA)


def tree_leaves(labelled_df: DataFrame, max_depth: int = 6) -> DataFrame:
    """Fit a Gini decision tree on all records and profile its leaves.

    The variance of a 0/1 label is half its Gini impurity, so a regressor learns the same splits.
    A classifier would merge leaves with the same majority class and hide their label distributions.
    """
    encoding = fit_encoding(labelled_df)
    examples = in_large_tasks(training_examples(labelled_df, encoding, "person_id"))
    if examples.isEmpty():
        return create_empty_table(labelled_df.sparkSession, LEAF_SCHEMA)
    regressor = DecisionTreeRegressor(
        maxDepth=max_depth, minInfoGain=1e-12, seed=DEFAULT_SEED
    )
    return explain.leaf_profile(regressor.fit(examples), examples, encoding.names)


def partial_dependence(labelled_df: DataFrame, column: str) -> DataFrame:
    """Compute partial dependence on a numeric column for the logistic and random forest models."""
    spark = labelled_df.sparkSession
    schema = DEPENDENCE_SCHEMA.format(column=column)
    if not has_both_labels(labelled_df):
        return create_empty_table(spark, schema)
    encoding = fit_encoding(labelled_df)
    grid = explain.dependence_grid(labelled_df, column)

    def compute_logistic_curve() -> list[float]:
        return explain.linear_dependence(
            fit_income_scorer(labelled_df, encoding), labelled_df, column, grid
        )

    def compute_forest_curve() -> list[float]:
        examples = in_large_tasks(training_examples(labelled_df, encoding, "person_id"))
        feature_index = encoding.names.index(column)
        return explain.forest_dependence(
            large_forest().fit(examples), examples, feature_index, grid
        )

    curves = run_in_parallel(
        spark, lambda fn: fn(), [compute_logistic_curve, compute_forest_curve]
    )
    return from_records(
        spark, zip(range(len(grid)), grid, *curves, strict=True), schema
    )


def decision_surface(
    labelled_df: DataFrame, x_col: str, y_col: str, c: float = 1.0
) -> DataFrame:
    """Fit a two-feature logistic model and predict probability and class over the data's range."""
    spark = labelled_df.sparkSession
    positive_rate, *bounds = labelled_df.agg(
        avg("label"), *(array(F.min(name), F.max(name)) for name in (x_col, y_col))
    ).first()
    if positive_rate in (None, 0, 1):
        return create_empty_table(spark, SURFACE_SCHEMA)
    [model] = fit_ridge_logistic(
        labelled_df, array(x_col, y_col), 2, [RidgeProblem(1 / c)]
    )
    ranges = [(low - SURFACE_MARGIN, high + SURFACE_MARGIN) for low, high in bounds]
    probability = sigmoid(dot(["x", "y"], model.weights) + model.intercept)
    return build_uniform_grid(spark, dict(zip("xy", ranges, strict=True))).withColumns(
        {
            "probability": probability,
            "prediction": (probability > EVEN_ODDS).cast("int"),
        }
    )


def _fit_ridge_model(
    labelled_df: DataFrame, encoding: FeatureEncoding
) -> tuple[LogisticFit | None, float]:
    row_count, positive_rate = labelled_df.agg(
        count("*"), zeroifnull(avg("label"))
    ).first()
    if not 0 < positive_rate < 1:
        return None, positive_rate
    if len(encoding.names) > MAX_NEWTON_FEATURES:
        examples = in_large_tasks(training_examples(labelled_df, encoding, "person_id"))
        return fit_wide_logistic(examples, 2 * RIDGE_PENALTY), positive_rate
    problem = RidgeProblem(2 * RIDGE_PENALTY * row_count, scaled=True)
    records = ensure_min_partitions(labelled_df, "person_id")
    return (
        fit_ridge_logistic(records, encoding.values(), len(encoding.names), [problem])[
            0
        ],
        positive_rate,
    )


def _with_ranks(sorted_rows: list[tuple]) -> list[tuple]:
    return [(*row, rank) for rank, row in enumerate(sorted_rows, start=1)]
