"""Jobs over the ``census`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quern.operators.cleaning import find_incomplete_rows, normalize_missing
from quern.operators.metrics.agreement import label_agreement
from quern.operators.metrics.classification import (
    Measure,
    accuracy,
    classification_report,
    curve_summary,
)
from quern.operators.profile import describe
from quern.operators.reshape import to_long
from quern.operators.scaling import standardize_out_of_fold
from quern.operators.splits import assign_folds
from quern.plans.census import classifiers, explanations, rates, searches
from quern.plans.census.records import (
    HIGH_INCOME,
    NUMERIC,
    prepare_labelled_records,
    named_features,
    trim_strings,
)
from quern.runtime import make_scratch_path
from quern.sources.tables import read_table

TWO_FEATURES = ("education_num", "hours_per_week")
UNKNOWN = "?"


def _read_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census")


def _read_labelled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_labelled_records(_read_census(spark, data_dir))


def census_education_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the never-married rate per education level and flag the highest."""
    return rates.education_rates(_read_census(spark, data_dir))


def census_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column's missing values, distinct values and distribution."""
    return describe(
        normalize_missing(_read_census(spark, data_dir).drop("person_id"), [UNKNOWN])
    )


def census_incomplete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the incomplete records excluded from modelling, with their missing columns."""
    return find_incomplete_rows(_read_census(spark, data_dir)).select(
        "person_id", "missing_columns"
    )


def census_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agreement metrics between household relationship and marital status."""
    return label_agreement(
        trim_strings(_read_census(spark, data_dir)), "relationship", "marital_status"
    )


def census_feature_encoding(
    spark: SparkSession, data_dir: str, encoding_dir: str | None = None
) -> DataFrame:
    """Encode the records as named numeric features, and save the encoding for new records."""
    encoding_path = encoding_dir or make_scratch_path(spark, "encoding")
    return named_features(_read_labelled_records(spark, data_dir), encoding_path)


def census_cv_folds(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Assign plain and stratified CV folds, and standardise using out-of-fold statistics."""
    df = _read_labelled_records(spark, data_dir).select(
        "person_id", "label", "age", "hours_per_week"
    )
    df = assign_folds(df, ["person_id"], folds, fold="plain_fold")
    df = assign_folds(
        df, ["person_id"], folds, stratify=["label"], fold="stratified_fold"
    )
    z_score_cols = {"age_z": "age", "hours_z": "hours_per_week"}
    return standardize_out_of_fold(df, z_score_cols, "stratified_fold", folds).drop(
        *z_score_cols.values()
    )


def census_score_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each numeric column, used as a score, separates the income classes."""
    scores = to_long(
        _read_labelled_records(spark, data_dir),
        NUMERIC,
        "score_column",
        "score",
        keep=["label"],
    )
    return curve_summary(scores, "score", ["score_column"])


def census_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline that predicts income from education level alone."""
    predictions = classifiers.predict_by_group_rate(
        _read_labelled_records(spark, data_dir), "education_num"
    )
    return classification_report(predictions)


def census_income_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train logistic and boosted income classifiers, score all records and evaluate both."""
    return classifiers.income_models(_read_labelled_records(spark, data_dir)).deliver(
        output_dir
    )


def census_tree_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and compare decision tree, random forest and GBT models, and score all records."""
    return classifiers.tree_models(_read_labelled_records(spark, data_dir)).deliver(
        output_dir
    )


def census_tuned_logistic(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = TWO_FEATURES,
    target: str = "income",
    positive: str = HIGH_INCOME,
    grid: Sequence[float] = classifiers.C_GRID,
    standardize: bool = False,
    measure: Measure = accuracy,
    output_dir: str | None = None,
) -> DataFrame:
    """Tune and refit a logistic classifier for ``target`` on a few numeric features."""
    labelled_df = prepare_labelled_records(
        _read_census(spark, data_dir), target, positive
    )
    result = classifiers.tuned_logistic(
        labelled_df, features, grid, standardize, measure
    )
    return result.deliver(output_dir)


def census_model_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the logistic and boosted classifiers' hyperparameters, and test the best models."""
    return searches.model_tuning(_read_labelled_records(spark, data_dir)).deliver(
        output_dir
    )


def census_tuned_explanation(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Tune both income classifiers, save the best models and report per-feature explanations."""
    model_path = model_dir or make_scratch_path(spark, "winners")
    return searches.tuned_explanation(
        _read_labelled_records(spark, data_dir), model_path
    ).deliver(output_dir)


def census_tree_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a decision tree's maximum depth to find where it starts to overfit."""
    return searches.tree_tuning(_read_labelled_records(spark, data_dir))


def census_ensemble_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune a random forest and three boosting variants, and rank the best models."""
    return searches.ensemble_tuning(_read_labelled_records(spark, data_dir)).deliver(
        output_dir
    )


def census_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feature weights of the regularised income model."""
    return explanations.logistic_weights(_read_labelled_records(spark, data_dir))


def census_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their importance in tree ensembles."""
    return explanations.feature_importance(_read_labelled_records(spark, data_dir))


def census_tree_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the decision rule and record counts for each leaf of a decision tree."""
    return explanations.tree_leaves(_read_labelled_records(spark, data_dir))


def census_partial_dependence(
    spark: SparkSession, data_dir: str, column: str = "age"
) -> DataFrame:
    """Compute the partial dependence of high-income probability on one numeric feature."""
    return explanations.partial_dependence(
        _read_labelled_records(spark, data_dir), column
    )


def census_decision_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the decision surface of an income model trained on education and working hours."""
    return explanations.decision_surface(
        _read_labelled_records(spark, data_dir), *TWO_FEATURES
    )
