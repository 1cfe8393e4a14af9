"""Least squares regression from an R-style formula."""

from __future__ import annotations

import re

from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, concat, lit

from quern.operators.cleaning import drop_incomplete_rows
from quern.operators.moments import vector_moments
from quern.operators.regression.least_squares import ModelFitError, solve

MAX_TERMS = 4096
NO_INTERCEPT = re.compile(r"(-\s*1|[~+]\s*0)\s*([+-]|$)")
FORMULA_SCHEMA = "term string, estimate double, n bigint"


def fit_formula(df: DataFrame, formula: str) -> list[tuple[str, float, int]]:
    """Fit ``formula`` and return its coefficients as ``FORMULA_SCHEMA`` rows.

    String columns are dummy-encoded as terms named ``column=category``. ``- 1`` removes the
    intercept, so no reference category is dropped. Transformed predictors must already be columns
    of ``df``. Rows with a missing value in any formula column are dropped.

    Raises ``ModelFitError`` if there is no unique solution.
    """
    tokens = re.findall(r"\w+|\.", formula)
    complete_df = drop_incomplete_rows(
        df.select(*(name for name in df.columns if name in tokens or "." in tokens))
    )
    if complete_df.isEmpty():
        raise ModelFitError("there are no rows")
    # RFormula names features column_category and rejects empty strings. Prefixing values with "="
    # marks where the category starts and keeps them non-empty.
    prefixed_df = complete_df.withColumns(
        {
            name: concat(lit("="), name)
            for name, dtype in complete_df.dtypes
            if dtype == "string"
        }
    )
    encoder = RFormula(formula=formula, featuresCol="_x", labelCol="_y").fit(
        prefixed_df
    )
    design_df = encoder.transform(prefixed_df)
    attr_groups = design_df.schema["_x"].metadata["ml_attr"]["attrs"].values()
    features = sorted(
        (attr["idx"], attr["name"]) for group in attr_groups for attr in group
    )
    if len(features) > MAX_TERMS:
        raise ValueError(
            f"the formula has {len(features)} terms, more than {MAX_TERMS}"
        )

    xy_df = design_df.select(
        array_append(vector_to_array(col("_x")), col("_y")).alias("row")
    )
    moments = vector_moments(xy_df, "row", len(features) + 1)
    has_intercept = not NO_INTERCEPT.search(formula)
    intercept, slopes = solve(moments, has_intercept)
    terms = [
        (name.replace("_=", "=", 1), slopes[index], moments.n)
        for index, name in features
    ]
    return [("intercept", intercept, moments.n), *terms] if has_intercept else terms
