"""Marital status and income rates per occupation and education level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from quern.functions.numeric import rounded_ratio
from quern.plans.census.records import HIGH_INCOME, RECORD_SCHEMA, trim_strings
from quern.runtime import materialize
from quern.sources.catalog import declare_csv_table

NEVER_MARRIED = "Never-married"
RATE_DECIMALS = 2

OCCUPATION_COUNTS = """
SELECT trim(occupation) AS occupation,
       count(*) AS people,
       count_if(trim(marital_status) LIKE 'Married-%') AS married,
       count_if(marital_status RLIKE '(?i)widow') AS widow,
       count_if(trim(marital_status) = 'Divorced') AS divorce,
       count_if(trim(marital_status) = 'Separated') AS separated,
       count_if(trim(marital_status) = :never_married) AS bachelor,
       count_if(trim(income) = :high_income) AS high_income
FROM IDENTIFIER(:table)
GROUP BY 1
"""


def occupation_rates(spark: SparkSession, table: str) -> DataFrame:
    """Compute marital status and high-income rates per occupation from a census table or view."""
    query_params = {
        "table": table,
        "never_married": NEVER_MARRIED,
        "high_income": HIGH_INCOME,
    }
    person_count = col("people")
    return spark.sql(OCCUPATION_COUNTS, query_params).select(
        "occupation",
        "people",
        *(
            rounded_ratio(col(status), person_count, RATE_DECIMALS).alias(
                f"{status}_rate"
            )
            for status in ("married", "widow", "divorce", "separated", "bachelor")
        ),
        (col("high_income") / person_count).alias("high_income_rate"),
    )


def occupation_rates_from_files(
    spark: SparkSession,
    csv_dir: str,
    table: str = "census_records",
    view: str = "occupation_rates",
    **csv_options: str,
) -> DataFrame:
    """Register census CSV files as ``table`` and their occupation rates as temp view ``view``."""
    declare_csv_table(spark, table, RECORD_SCHEMA, csv_dir, **csv_options)
    occupation_rates(spark, table).createOrReplaceTempView(view)
    return spark.table(view)


def education_rates(records: DataFrame) -> DataFrame:
    """Return each education level's never-married rate and the highest among its occupations."""
    group_counts = materialize(
        trim_strings(records)
        .groupBy("education", "occupation")
        .agg(
            count("*").alias("n"),
            count_if(col("marital_status") == NEVER_MARRIED).alias("bachelors"),
        )
    )
    rate = rounded_ratio(F.sum("bachelors"), F.sum("n"), RATE_DECIMALS)
    rates_by_occupation = group_counts.groupBy("occupation").agg(
        rate.alias("occupation_rate")
    )
    max_rate = (
        group_counts.groupBy("education")
        .agg(rate.alias("rate"))
        .agg(F.max("rate"))
        .scalar()
    )
    return (
        group_counts.join(rates_by_occupation, "occupation", "left")
        .groupBy("education")
        .agg(
            F.sum("n").alias("people"),
            rate.alias("bachelor_rate"),
            (rate == max_rate).alias("is_top"),
            F.max("occupation_rate").alias("top_occupation_rate"),
        )
    )
