"""Jobs over the ``club_bookings``, ``club_facilities`` and ``club_members`` tables."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from quern.plans.club import reports
from quern.sources.tables import read_table


def _read_club_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("club_bookings", "club_facilities", "club_members")
    return [read_table(spark, data_dir, name) for name in table_names]


def club_facility_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which facilities charge members and how their fees compare with maintenance costs."""
    return reports.facility_fees(read_table(spark, data_dir, "club_facilities"))


def club_newest_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members with the latest join date."""
    return reports.newest_members(read_table(spark, data_dir, "club_members"))


def club_tennis_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members who have booked each tennis court."""
    return reports.facility_users(*_read_club_tables(spark, data_dir), "%Tennis Court%")


def club_costly_bookings(
    spark: SparkSession, data_dir: str, day: str = "2012-09-14"
) -> DataFrame:
    """List the bookings on ``day`` that cost more than 30."""
    return reports.costly_bookings(
        *_read_club_tables(spark, data_dir), datetime.date.fromisoformat(day)
    )


def club_facility_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum guest and member revenue per facility, and flag low-revenue facilities."""
    return reports.facility_revenue(*_read_club_tables(spark, data_dir))


def club_low_earners(
    spark: SparkSession, data_dir: str, low_below: float = 1000
) -> DataFrame:
    """List the facilities with revenue below ``low_below``, including those with no bookings."""
    return reports.low_revenue_facilities(
        *_read_club_tables(spark, data_dir), low_below
    )
