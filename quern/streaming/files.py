"""A file-based streaming source with checkpoint and trigger configuration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source for Parquet files in ``folder``, checkpointed to ``state_dir``.

    Without a trigger ``interval`` (e.g. ``"1 minute"``), a query processes the available files and
    stops. ``files_per_batch`` limits each micro-batch; remaining files are deferred to the next.
    """

    folder: str
    state_dir: str
    interval: str | None = None
    files_per_batch: int = 1000

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the input directory as a streaming DataFrame."""
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(self.folder)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query, resuming from the checkpoint if one exists."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.state_dir)
            .trigger(**trigger)
            .start()
        )
