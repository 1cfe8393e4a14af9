"""An append-only Parquet table with merge-on-read upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from quern.functions.numeric import all_of
from quern.operators.ranking import latest_per_key
from quern.sources.tables import create_empty_table, has_entries


@dataclass(frozen=True)
class KeyedTable:
    """A table that exposes the latest row per ``key``, ordered by the ``version`` columns.

    Upserts append only new keys and newer versions, and reads deduplicate by key. Upserts are
    therefore idempotent: batches can be replayed or arrive out of order, and a partially failed
    load can be rerun. Without ``version`` columns, the first row written for each key is kept.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    version: Sequence[str] = ()

    def upsert(self, batch_df: DataFrame) -> None:
        """Merge a batch into the table, creating the table if it does not exist."""
        existing_df = self._all_versions()
        updates_df = self._winners(
            batch_df.select(*existing_df.columns).to(existing_df.schema)
        )
        if has_entries(self.spark, self.path):
            source = updates_df.alias("new")
            target = existing_df.alias("old")
            join_condition = all_of(
                source[name].eqNullSafe(target[name]) for name in self.key
            )
            if self.version:
                join_condition &= struct(
                    *(target[name] for name in self.version)
                ) >= struct(*(source[name] for name in self.version))
            updates_df = source.join(target, join_condition, "left_anti")
        updates_df.write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._winners(self._all_versions())

    def compact(self, path: str) -> KeyedTable:
        """Copy the current rows to a new table, omitting superseded versions."""
        self.read().write.parquet(path)
        return replace(self, path=path)

    def _all_versions(self) -> DataFrame:
        if not has_entries(self.spark, self.path):
            return create_empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def _winners(self, df: DataFrame) -> DataFrame:
        if self.version:
            return latest_per_key(df, self.key, self.version)
        return df.dropDuplicates(list(self.key))
