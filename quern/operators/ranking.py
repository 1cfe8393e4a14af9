"""Top-k and maximum-row selection. Each task keeps only its local top rows before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    create_map,
    desc,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from quern.functions.numeric import ColumnOrName, as_column


def top_k(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    k: int,
    by: Sequence[str] = (),
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows, overall or per ``by`` group, ranked from 1 in ``rank_col``."""
    candidates = df if by else df.orderBy(*order).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return candidates.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def with_top_k_rank(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
    condition: Column | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a rank to the top ``k`` rows matching ``condition``; all other rows get null."""
    candidates = df if condition is None else df.filter(condition)
    ranks = top_k(candidates, order, k, by, rank_col).select(*keys, rank_col)
    return df.join(ranks if by else broadcast(ranks), list(keys), "left")


@dataclass(frozen=True)
class RankingSpec:
    """A ranking of the ``size`` most frequent values of ``item`` in rows matching ``where``."""

    name: str
    item: ColumnOrName
    size: int = 10
    where: Column | None = None


def most_frequent(
    df: DataFrame, specs: Sequence[RankingSpec], count: str = "n"
) -> DataFrame:
    """Compute any number of frequency rankings in a single scan.

    The output has ``board`` (ranking name), ``place`` (rank), ``item`` and the item's count. Null
    items are excluded, and ties are broken by item in ascending order.
    """

    def build_entry(spec: RankingSpec) -> Column:
        item = as_column(spec.item)
        filtered_item = item if spec.where is None else when(spec.where, item)
        return struct(lit(spec.name).alias("board"), filtered_item.alias("item"))

    counts = (
        df.select(inline(array(*map(build_entry, specs))))
        .filter(col("item").isNotNull())
        .groupBy("board", "item")
        .agg(F.count("*").alias(count))
    )
    limits = create_map(
        *(lit(value) for spec in specs for value in (spec.name, spec.size))
    )
    return (
        top_k(
            counts,
            [desc(count), "item"],
            max(spec.size for spec in specs),
            by=["board"],
        )
        .filter(col("place") <= limits[col("board")])
        .select("board", "place", "item", count)
    )


def rows_at_maximum(df: DataFrame, column: str) -> DataFrame:
    """Return all rows with the maximum non-null value of ``column``."""
    return df.filter(col(column) == df.agg(F.max(column)).scalar())


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version`` columns."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*version)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)
