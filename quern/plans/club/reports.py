"""Reports on facilities, members and bookings.

All guests share one member ID, which makes it a hot key. Bookings may contain duplicate rows.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    lit,
    nanvl,
    when,
)

from quern.operators.joins import lookup_join
from quern.operators.ranking import rows_at_maximum

GUEST_ID = 0
RATE_COLUMNS = ("facid", "facility_name", "membercost", "guestcost")

LOW_REVENUE_FACILITIES = """
SELECT facid, facility_name, revenue
FROM (
    SELECT facid, facility_name,
           coalesce(sum(nanvl(slots * if(is_guest, guestcost, membercost), NULL)), 0) AS revenue
    FROM {facilities}
    LEFT JOIN (
        SELECT facid, memid = :guest AS is_guest, sum(slots) AS slots
        FROM (
            SELECT facid, memid, sum(slots) AS slots
            FROM (SELECT DISTINCT bookid, facid, memid, slots FROM {bookings})
            GROUP BY facid, memid)
        LEFT SEMI JOIN {members} USING (memid)
        GROUP BY 1, 2) USING (facid)
    GROUP BY facid, facility_name)
WHERE round(revenue, 2) < :limit
ORDER BY revenue, facid
"""


def _nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark orders NaN above all numbers, so it passes any lower bound."""
    return nanvl(value, lit(None).cast("double"))


def _booking_cost() -> Column:
    rate = when(col("memid") == GUEST_ID, col("guestcost")).otherwise(col("membercost"))
    return _nan_to_null(col("slots") * rate)


def _member_names(members: DataFrame) -> DataFrame:
    full_name = concat("firstname", lit(" "), "surname")
    return members.select("memid", full_name.alias("member_name"))


def facility_fees(
    facilities: DataFrame,
    requested_ids: Sequence[int] = (1, 5),
    fee_multiplier: float = 5,
    maintenance_threshold: float = 100,
) -> DataFrame:
    """Compare each facility's member fee with its monthly maintenance cost."""
    fee = _nan_to_null(col("membercost"))
    maintenance = col("monthlymaintenance")
    free_count = facilities.agg(count_if(col("membercost") == 0)).scalar()
    return facilities.select(
        "facid",
        "facility_name",
        "membercost",
        "monthlymaintenance",
        coalesce(fee > 0, lit(False)).alias("charges_members"),
        coalesce((fee > 0) & (fee * fee_multiplier < maintenance), lit(False)).alias(
            "low_fee"
        ),
        when(maintenance > maintenance_threshold, "Expensive")
        .otherwise("Cheap")
        .alias("upkeep_class"),
        col("facid").isin(*requested_ids).alias("is_requested"),
        free_count.alias("free_facilities"),
    )


def newest_members(members: DataFrame) -> DataFrame:
    """Return the members with the latest ``joindate``, including ties."""
    return rows_at_maximum(
        members.select("memid", "firstname", "surname", "joindate"), "joindate"
    )


def facility_users(
    bookings: DataFrame, facilities: DataFrame, members: DataFrame, name_pattern: str
) -> DataFrame:
    """Return the members who booked each facility matching a LIKE pattern, sorted by member name."""
    matching_facilities = facilities.filter(col("facility_name").like(name_pattern))
    member_bookings = bookings.filter(col("memid") != GUEST_ID).select("memid", "facid")
    usage = lookup_join(
        member_bookings,
        matching_facilities.select("facid", "facility_name"),
        "facid",
        "inner",
    ).distinct()
    return (
        usage.join(_member_names(members), "memid")
        .select("memid", "facid", "member_name", "facility_name")
        .orderBy(asc_nulls_last("member_name"), "memid", "facid")
    )


def costly_bookings(
    bookings: DataFrame,
    facilities: DataFrame,
    members: DataFrame,
    day: datetime.date,
    cost_threshold: float = 30,
) -> DataFrame:
    """Return the bookings on ``day`` that exceed ``cost_threshold``, sorted by descending cost."""
    day_start, day_end = (
        lit(date).cast("timestamp_ntz")
        for date in (day, day + datetime.timedelta(days=1))
    )
    day_bookings = (
        bookings.filter((col("starttime") >= day_start) & (col("starttime") < day_end))
        .select("bookid", "facid", "memid", "slots")
        .distinct()
    )
    high_cost_bookings = (
        lookup_join(day_bookings, facilities.select(*RATE_COLUMNS), "facid", "inner")
        .withColumn("cost", _booking_cost())
        .filter(col("cost") > cost_threshold)
    )
    return (
        lookup_join(high_cost_bookings, _member_names(members), "memid", "inner")
        .select("bookid", "facility_name", "member_name", "cost")
        .orderBy(desc("cost"), "bookid")
    )


def facility_revenue(
    bookings: DataFrame,
    facilities: DataFrame,
    members: DataFrame,
    revenue_threshold: float = 1000,
) -> DataFrame:
    """Return the booking count and revenue per facility, sorted by descending revenue.

    Bookings are pre-aggregated by member, facility and slot count before any join, which reduces
    the skewed guest key to a few rows.
    """
    booking_counts = (
        bookings.select("bookid", "facid", "memid", "slots")
        .distinct()
        .groupBy("facid", "memid", "slots")
        .count()
        .join(members, "memid", "left_semi")
    )
    return (
        lookup_join(booking_counts, facilities.select(*RATE_COLUMNS), "facid", "inner")
        .withColumn("cost", _booking_cost())
        .filter(col("cost").isNotNull())
        .groupBy("facid", "facility_name")
        .agg(
            F.sum("count").alias("bookings"),
            F.sum(col("count") * col("cost")).alias("revenue"),
        )
        .withColumn("is_low", F.round("revenue", 2) < revenue_threshold)
        .orderBy(desc("revenue"), "facid")
    )


def low_revenue_facilities(
    bookings: DataFrame,
    facilities: DataFrame,
    members: DataFrame,
    revenue_threshold: float = 1000,
) -> DataFrame:
    """Return the facilities with revenue below ``revenue_threshold``, using Spark SQL.

    Unlike ``facility_revenue``, this includes facilities with no bookings.
    """
    tables = {"bookings": bookings, "facilities": facilities, "members": members}
    return bookings.sparkSession.sql(
        LOW_REVENUE_FACILITIES,
        {"guest": GUEST_ID, "limit": revenue_threshold},
        **tables,
    )
