"""Census schema and preprocessing of raw records into labelled examples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, trim

from quern.operators.classification.encoding import (
    FeatureEncoding,
    named_entries,
    vocabulary_table,
)
from quern.operators.cleaning import drop_incomplete_rows
from quern.sources.tables import write_table

RECORD_SCHEMA = """age double, workclass string, fnlwgt double, education string,
    education_num double, marital_status string, occupation string, relationship string,
    race string, sex string, capital_gain double, capital_loss double, hours_per_week double,
    native_country string, income string"""
CATEGORICAL = (
    "workclass",
    "education",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "native_country",
)
NUMERIC = (
    "age",
    "fnlwgt",
    "education_num",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
)
HIGH_INCOME = ">50K"


def trim_strings(records: DataFrame) -> DataFrame:
    """Trim string columns, as nearly all census strings are padded. Supports streaming input."""
    string_cols = [name for name, dtype in records.dtypes if dtype == "string"]
    return records.withColumns({name: trim(name) for name in string_cols})


def prepare_labelled_records(
    records: DataFrame, target: str = "income", positive: str = HIGH_INCOME
) -> DataFrame:
    """Drop incomplete rows, trim strings and add ``label`` (1 if the target is ``positive``)."""
    label = (col(target) == positive).cast("int")
    return trim_strings(drop_incomplete_rows(records)).withColumn("label", label)


def positive_rate(examples: DataFrame) -> float:
    """Return the mean label, which is strictly between 0 and 1 iff both classes are present."""
    return examples.agg(avg("label")).first()[0] or 0.0


def has_both_labels(examples: DataFrame) -> bool:
    """Return whether both positive and negative examples are present."""
    return 0 < positive_rate(examples) < 1


def fit_encoding(labelled_df: DataFrame) -> FeatureEncoding:
    """Fit the encoding on all fourteen feature columns."""
    return FeatureEncoding.fit(labelled_df, CATEGORICAL, NUMERIC)


def named_features(labelled_df: DataFrame, encoding_dir: str) -> DataFrame:
    """Return one row per record and non-zero feature, writing the encoding to ``encoding_dir``."""
    vocabulary = write_table(
        vocabulary_table(labelled_df, CATEGORICAL, NUMERIC), encoding_dir
    )
    return named_entries(labelled_df, vocabulary, ["person_id", "label"]).select(
        "person_id",
        "slot",
        "feature",
        col("value").alias("feature_value"),
        "label",
        "n_slots",
    )
