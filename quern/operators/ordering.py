"""Row numbers, running sums and forward fill over groups of any size.

A standard window processes each group in a single task. These operators split each group into
ordered partitions, run the window within each one, and use a summary with one row per partition to
account for the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    max_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
    zeroifnull,
)

from quern.functions.numeric import ColumnOrName, all_of
from quern.runtime import materialize

# Bits of the 64-bit sort key used by each level, lowest first. The top level gets the remaining 24.
FORWARD_FILL_LEVEL_BITS = (16, 24)


@dataclass(frozen=True)
class SplitWindow:
    """A window whose ``by`` groups are partitioned by ``part``, which must ascend with ``order``.

    Set ``null_groups`` to False if the ``by`` columns contain no nulls, so that the summary join
    and the window can share a shuffle.
    """

    by: Sequence[str]
    part: str
    order: Sequence[ColumnOrName] = ()
    null_groups: bool = True

    @property
    def inside_part(self) -> WindowSpec:
        """The ordered window over a single partition."""
        return Window.partitionBy(*self.by, self.part).orderBy(*self.order)

    @property
    def all_parts(self) -> WindowSpec:
        """The window over the summary rows of all partitions in the group."""
        return Window.partitionBy(*self.by)

    @property
    def earlier_parts(self) -> WindowSpec:
        """The window over the summary rows of the preceding partitions in the group."""
        return self.all_parts.orderBy(self.part).rowsBetween(
            Window.unboundedPreceding, -1
        )

    def summary(self, df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        """Return one row per partition; ``columns`` are aggregates or windows over aggregates."""
        agg_exprs = (column.alias(name) for name, column in columns.items())
        return df.groupBy(*self.by, self.part).agg(*agg_exprs)

    def attach(self, df: DataFrame, summary: DataFrame) -> DataFrame:
        """Inner join ``df`` to ``summary`` on the group and partition keys."""
        aliases = {key: f"_of_{key}" for key in [*self.by, self.part]}
        join_condition = all_of(
            (
                col(key).eqNullSafe(col(alias))
                if self.null_groups and df.schema[key].nullable
                else col(key) == col(alias)
            )
            for key, alias in aliases.items()
        )
        return df.join(summary.withColumnsRenamed(aliases), join_condition).drop(
            *aliases.values()
        )

    def running_sums(
        self,
        df: DataFrame,
        sums: Mapping[str, Column],
        inclusive: bool = True,
        totals: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running sums within each group, treating nulls as 0.

        ``inclusive`` controls whether the current row is included. ``totals`` adds sums over the
        whole group, computed from the same summary.
        """
        offsets = {
            f"_before_{name}": F.sum(F.sum(value)).over(self.earlier_parts)
            for name, value in sums.items()
        }
        group_totals = {
            name: F.sum(F.sum(value)).over(self.all_parts)
            for name, value in (totals or {}).items()
        }
        window = self.inside_part.rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        running_cols = {
            name: zeroifnull(f"_before_{name}") + zeroifnull(F.sum(value).over(window))
            for name, value in sums.items()
        }
        summary = self.summary(df, offsets | group_totals)
        return self.attach(df, summary).withColumns(running_cols).drop(*offsets)

    def overall(
        self,
        df: DataFrame,
        totals: Mapping[str, tuple[Callable[[Column], Column], Column]],
    ) -> DataFrame:
        """Add group aggregates, each given as ``F.sum``, ``F.min`` or ``F.max`` and a column."""
        agg_exprs = {
            name: agg_func(agg_func(value)).over(self.all_parts)
            for name, (agg_func, value) in totals.items()
        }
        return self.attach(df, self.summary(df, agg_exprs))


def range_partition_and_sort(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort globally, adding a partition ID, ``_range``, and consecutive ``_row`` IDs within each.

    Range boundaries are sampled, so the result is materialized to keep the IDs stable.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )


def with_position(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    position_col: str = "position",
    size_col: str = "group_size",
) -> DataFrame:
    """Add a zero-based row number within each group and the group size. ``order`` must be unique."""
    window = SplitWindow(by, "_range")
    rows_before = zeroifnull(F.sum(count("*")).over(window.earlier_parts))
    sorted_df = range_partition_and_sort(df, [*by, *order])
    offsets = window.summary(
        sorted_df,
        {
            "_shift": rows_before - F.min("_row"),
            size_col: F.sum(count("*")).over(window.all_parts),
        },
    )
    numbered = window.attach(sorted_df, offsets).withColumn(
        position_col, col("_row") + col("_shift")
    )
    return numbered.drop("_range", "_row", "_shift")


def with_running_sums(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    sums: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running sums within each group, including the current row. ``order`` must be unique."""
    sorted_df = range_partition_and_sort(df, [*by, *order])
    return (
        SplitWindow(by, "_range", ["_row"])
        .running_sums(sorted_df, sums)
        .drop("_range", "_row")
    )


def assign_dense_ids(
    df: DataFrame, column: str, seen_at: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct value with ``first_seen`` and a consecutive ``dense_id`` in that order."""
    first_seen_df = df.groupBy(*by, column).agg(F.min(seen_at).alias("first_seen"))
    return with_position(first_seen_df, ["first_seen", column], by, "dense_id").drop(
        "group_size"
    )


def forward_fill(
    df: DataFrame,
    value_col: str,
    order_col: str,
    by: Sequence[str],
    output_col: str,
    level_bits: Sequence[int] = FORWARD_FILL_LEVEL_BITS,
) -> DataFrame:
    """Add the group's last non-null ``value_col`` strictly before each row as ``output_col``.

    ``order_col`` must be a unique integer sort key. Rows are bucketed into ranges of ``2 ** bits``
    keys, and each bucket's last non-null value is forward filled recursively. This bounds the size
    of every window regardless of the key distribution.
    """
    frame = Window.unboundedPreceding, -1
    if not level_bits:
        window = Window.partitionBy(*by).orderBy(order_col).rowsBetween(*frame)
        return df.withColumn(output_col, last(value_col, ignorenulls=True).over(window))

    bucket_col = f"_part{len(level_bits)}"
    fill_col = f"_opening{len(level_bits)}"
    bucketed_df = df.withColumn(bucket_col, shiftright(order_col, level_bits[0]))
    last_values = bucketed_df.groupBy(*by, bucket_col).agg(
        max_by(value_col, when(col(value_col).isNotNull(), col(order_col))).alias(
            value_col
        )
    )
    if len(level_bits) > 1:
        # The next level reads its input twice, so materialize it to avoid rescanning the source.
        last_values = materialize(last_values)
    fill_df = forward_fill(
        last_values, value_col, bucket_col, by, fill_col, level_bits[1:]
    ).drop(value_col)
    window = Window.partitionBy(*by, bucket_col).orderBy(order_col).rowsBetween(*frame)
    return (
        bucketed_df.withColumn(
            output_col, last(value_col, ignorenulls=True).over(window)
        )
        .join(fill_df, [*by, bucket_col])
        .select(*df.columns, coalesce(output_col, fill_col).alias(output_col))
    )
