"""Data layout shared by all time series operators.

Each series is split into spans: chunks of bounded length, stored one per row. A span is prefixed
with an overlap of preceding values, so lags and rolling windows can be computed within the row.
This distributes a long series across many tasks and needs only one shuffle to sort and deduplicate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    collect_list,
    collect_set,
    concat,
    explode,
    first,
    flatten,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType

from quern.operators.ordering import SplitWindow
from quern.runtime import materialize, spread


@dataclass(frozen=True)
class Series:
    """Defines one time series of ``value`` per ``keys``, sorted by a date or integer ``order``.

    Steps are counted in rows, so gaps in ``order`` are ignored. Input rows must have no nulls, and
    rows with the same keys and order must be exact duplicates. The first ``train_share`` of each
    series is the training set.
    """

    keys: Sequence[str]
    order: str
    value: str
    train_share: float = 0.8
    span_steps: int = 2048

    def window(self, *extra_keys: str) -> SplitWindow:
        """Return a window for running and whole-series aggregates over spans or observations."""
        return SplitWindow(
            [*self.keys, *extra_keys], "span", [self.order], null_groups=False
        )

    def span_number(self, df: DataFrame) -> Column:
        """Return the span index for each row of ``df``."""
        is_date = isinstance(df.schema[self.order].dataType, DateType)
        step = unix_date(self.order) if is_date else F.col(self.order)
        return floor(step / self.span_steps)

    def spans(
        self, df: DataFrame, lookback: int, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Group each series into one row per ``span``, with up to ``lookback`` overlap values.

        ``rows`` holds the span's order, value and ``keep`` columns; its first ``n_training``
        entries are training rows. ``values`` holds ``lead`` overlap values followed by the span's
        own values. ``training_length`` is the number of training rows in the whole series.
        """
        rows = sort_array(collect_set(struct(self.order, self.value, *keep))).alias(
            "rows"
        )
        spans = materialize(
            df.groupBy(*self.keys, self.span_number(df).alias("span")).agg(rows)
        )

        window = self.window()
        span_values = F.col("rows")[self.value]
        size = array_size("rows")
        prior_spans = window.all_parts.orderBy("span").rowsBetween(-lookback, -1)
        prior_tails = collect_list(first(_tail(span_values, lookback))).over(
            prior_spans
        )
        length = F.sum(F.sum(size)).over(window.all_parts)
        summary = window.summary(
            spans,
            {
                "start": zeroifnull(F.sum(F.sum(size)).over(window.earlier_parts)),
                "training_length": floor(length * Decimal(str(self.train_share))).cast(
                    "bigint"
                ),
                "lead_in": _tail(flatten(prior_tails), lookback),
            },
        )
        remaining_train_rows = greatest(
            F.col("training_length") - F.col("start"), lit(0)
        )
        return window.attach(spans, materialize(summary)).select(
            *self.keys,
            "span",
            "rows",
            least(remaining_train_rows, size).cast("int").alias("n_training"),
            concat("lead_in", span_values).alias("values"),
            array_size("lead_in").alias("lead"),
            "training_length",
        )

    def observations(self, spans: DataFrame, lookback: int) -> DataFrame:
        """Explode spans into rows with ``is_test`` and a ``history`` of up to ``lookback`` lags."""
        exploded = spread(spans, *self.keys, "span").select("*", posexplode("rows"))
        n_preceding = F.col("lead") + F.col("pos")
        history_size = least(n_preceding, lit(lookback))
        return exploded.select(
            "*",
            "col.*",
            (F.col("pos") >= F.col("n_training")).alias("is_test"),
            F.slice("values", n_preceding - history_size + 1, history_size).alias(
                "history"
            ),
        ).drop("rows", "n_training", "values", "lead", "pos", "col")

    def training_spans(self, df: DataFrame, lookback: int) -> DataFrame:
        """Return each span's training ``values``, overlap size ``lead`` and total ``length``."""
        spans = self.spans(df, lookback).filter(F.col("n_training") > 0)
        return spans.select(
            *self.keys,
            "span",
            F.slice("values", 1, F.col("lead") + F.col("n_training")).alias("values"),
            "lead",
            F.col("training_length").alias("length"),
        )


def lagged(steps: int) -> Column:
    """Return the value ``steps`` rows before an observation, or null before the series starts."""
    return try_element_at("history", lit(-steps))


def difference_spans(spans: DataFrame, diff_order: Column, most: int) -> DataFrame:
    """Difference the training spans ``diff_order`` times, capped at ``most``."""
    values = F.col("values")
    diffs = transform(
        F.slice(values, 2, array_size(values)),
        lambda value, index: value - values[index],
    )
    updates = {
        "values": diffs,
        "lead": greatest(F.col("lead") - 1, lit(0)),
        "length": F.col("length") - 1,
    }
    for i in range(most):
        needs_diff = diff_order > i
        spans = spans.withColumns(
            {
                name: when(needs_diff, col).otherwise(F.col(name))
                for name, col in updates.items()
            }
        )
    return spans


def levels_and_differences(spans: DataFrame) -> DataFrame:
    """Return each training span as both ``level`` (original) and ``change`` (first difference)."""
    forms = spans.withColumn("form", explode(lit(["level", "change"])))
    return difference_spans(forms, (F.col("form") == "change").cast("int"), most=1)


def _tail(values: Column, count: int) -> Column:
    return F.slice(values, greatest(array_size(values) - count + 1, lit(1)), count)
