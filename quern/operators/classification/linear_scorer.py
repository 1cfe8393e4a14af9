"""A persistable logistic model and its feature encoding, for batch or streaming scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quern.functions.numeric import sigmoid
from quern.operators.classification.encoding import FeatureEncoding
from quern.sources.tables import from_records

MODEL_SCHEMA = "weights array<double>, intercept double, threshold double"


@dataclass(frozen=True)
class LinearScorer:
    """Binary classifier that predicts 1 above ``threshold``. ``intercept`` is None if unfitted."""

    encoding: FeatureEncoding
    weights: Sequence[float]
    intercept: float | None
    threshold: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearScorer:
        """Load a scorer written by ``save``."""
        model = spark.read.schema(MODEL_SCHEMA).parquet(f"{path}/model").first()
        return cls(FeatureEncoding.load(spark, f"{path}/encoding"), *model)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the encoding and the model to a new directory."""
        self.encoding.save(spark, f"{path}/encoding")
        model = (list(self.weights), self.intercept, self.threshold)
        from_records(spark, [model], MODEL_SCHEMA).write.parquet(f"{path}/model")

    def margin(self) -> Column:
        """Return the log odds of label 1."""
        return self.encoding.weighted_sum(self.weights) + lit(self.intercept)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction``; both are null if a row cannot be encoded."""
        scored = df.withColumn("probability", sigmoid(self.margin()))
        return scored.withColumn(
            "prediction", (col("probability") > self.threshold).cast("int")
        )
