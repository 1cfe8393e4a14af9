"""Tests for physical plan properties that determine performance on large tables."""

import re

import pytest
from quern.operators.timeseries.forecasting import rolling_backtest
from quern.plans.club import jobs as club
from quern.plans.films import jobs as films
from quern.plans.prices import analysis as prices
from quern.plans.projects import jobs as projects
from quern.plans.store import jobs as store
from quern.plans.weblogs import jobs as weblogs
from quern.sources.tables import read_table
from tests.helpers import physical_plan


@pytest.fixture(scope="module")
def plan_of(spark, data_dir):
    """Return a function that renders a job's full physical plan with auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return lambda job: physical_plan(job(session, data_dir))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (weblogs.access_log_rejects, 0),
        (weblogs.access_log_null_audit, 1),
        (weblogs.access_log_daily_estimates, 1),
        (weblogs.access_log_leaders, 2),
        (projects.project_sector_records, 0),
        (projects.project_rankings, 2),
        (films.film_repeat_roles, 1),
        (store.store_trend_lines, 1),
    ],
)
def test_plan_has_single_scan_and_expected_shuffle_count(plan_of, job, shuffles):
    plan = plan_of(job)
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == shuffles
    assert "Python" not in plan


def test_date_filter_is_pushed_down(plan_of):
    pushed_filters = re.findall(
        r"PushedFilters: \[(.*?)\]", plan_of(club.club_costly_bookings)
    )
    assert any("GreaterThanOrEqual(starttime" in filters for filters in pushed_filters)


def test_unused_columns_are_pruned(plan_of):
    assert "struct<film_year:int,role_type:string,billing:int>" in plan_of(
        films.film_role_mix
    )


def test_top_billed_cast_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", plan_of(films.film_top_billed_cast)
    )


def test_backtest_explodes_spans_once(plan_of):
    series = prices.OPENING_PRICES
    plan = plan_of(
        lambda *args: rolling_backtest(read_table(*args, "daily_prices"), series)
    )
    assert plan.count("Generate posexplode") == 1
