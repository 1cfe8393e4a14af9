"""Pivot bookings into one facility usage vector per member."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    map_from_entries,
    map_keys,
    struct,
    transform,
)

from quern.operators.clustering.points import WeightedPoints
from quern.operators.joins import lookup_join
from quern.plans.club.reports import GUEST_ID
from quern.runtime import collect_bounded, materialize

MAX_FACILITIES = 4096


@dataclass(frozen=True)
class UsageMatrix:
    """Member-by-facility usage matrix, excluding guests. Vectors are ordered by facility ID."""

    bookings: DataFrame
    facilities: DataFrame

    @cached_property
    def facility_ids(self) -> list[int]:
        """The facility ID at each vector index, in ascending order."""
        rows = collect_bounded(
            self.facilities.select("facid"), MAX_FACILITIES, "facilities"
        )
        return sorted(row.facid for row in rows)

    @cached_property
    def id_array(self) -> Column:
        """``facility_ids`` as an array literal."""
        return lit(self.facility_ids).cast("array<bigint>")

    @cached_property
    def members(self) -> DataFrame:
        """Each ``memid`` with its binary usage ``vector``; bookings need no deduplication."""
        booked = (
            self._by_members()
            .groupBy("memid")
            .agg(collect_set("facid").alias("booked"))
        )
        return materialize(
            booked.select("memid", self._used(col("booked")).alias("vector"))
        )

    @cached_property
    def points(self) -> WeightedPoints:
        """The distinct usage vectors, weighted by member count."""
        return WeightedPoints.of(self.members, "memid", "vector")

    def matrix(self) -> DataFrame:
        """Return ``memid``, ``used`` and ``mean_slots`` (mean booking length per facility)."""
        means = col("means")
        mean_slots = transform(
            self.id_array, lambda facid: coalesce(means[facid], lit(0.0))
        )
        return (
            self._by_members()
            .select("bookid", "memid", "facid", "slots")
            .distinct()
            .groupBy("memid", "facid")
            .agg(avg("slots").alias("mean"))
            .groupBy("memid")
            .agg(map_from_entries(collect_list(struct("facid", "mean"))).alias("means"))
            .withColumns(
                {"used": self._used(map_keys(means)), "mean_slots": mean_slots}
            )
            .drop("means")
        )

    def per_member(self, labelled_points: DataFrame) -> DataFrame:
        """Join each point's results back to all members with the same vector."""
        results = materialize(labelled_points.drop("point_id", "weight"))
        return lookup_join(self.members, results, "vector", "inner")

    def _by_members(self) -> DataFrame:
        is_known_facility = col("facid").isin(*self.facility_ids)
        return self.bookings.filter(is_known_facility & (col("memid") != GUEST_ID))

    def _used(self, booked: Column) -> Column:
        return transform(
            self.id_array, lambda facid: array_contains(booked, facid).cast("int")
        )
