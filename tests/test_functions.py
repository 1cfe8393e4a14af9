"""Tests for column expressions and the helper functions called from Spark tasks."""

import math
from datetime import date
from urllib.parse import urljoin

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from quern.functions import numeric, text
from quern.functions.documents import is_json_object
from quern.functions.tails import f_tail, t_critical, t_p_value
from quern.functions.urls import resolve_url
from quern.sources.tables import from_records
from tests import brute_force

NO_DEADLINE = settings(deadline=None, database=None)
MARKUP_FRAGMENTS = (
    "<li>|</li>|<ul>|<a href>|</p>|<!--|-->|<|&|x|</page>|<![ x]>|<?".split("|")
)


def evaluate_expression(spark, data_type, values, expression):
    df = from_records(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_numeric_helpers_handle_null_non_finite_and_zero_values(spark):
    values = [0.5, 7.0, math.nan, -math.inf, None]
    assert evaluate_expression(
        spark, "double", values, numeric.finite_or_null("x")
    ) == [0.5, 7, *[None] * 3]
    assert evaluate_expression(
        spark, "double", [0.5, 7.0, None], numeric.clip("x", 1, 5)
    ) == [1, 5, None]
    assert evaluate_expression(
        spark, "int", [0, 4], numeric.ratio_or_zero(lit(1), "x")
    ) == [0, 0.25]


def test_rounding(spark):
    ratio = numeric.rounded_ratio(col("x"), lit(200), 2)
    assert evaluate_expression(spark, "int", [29, 57, 1], ratio) == [0.15, 0.29, 0.01]
    assert evaluate_expression(
        spark, "int", [1999, 2000, -5], numeric.floor_to("x", 10)
    ) == [1990, 2000, -10]


def test_strict_date_and_number_parsing(spark):
    dates = [
        "2020-02-29",
        "2021-02-29",
        "2020-1-1",
        "2020-01-01\n",
        "2020",
        "0000-01-01",
    ]
    numbers = ["-1.5e2", "NaN", "1d", " 1", "n/a"]
    leap_day = date(2020, 2, 29)
    assert evaluate_expression(spark, "string", dates, text.parse_strict_date("x")) == [
        leap_day,
        *[None] * 5,
    ]
    assert evaluate_expression(
        spark, "string", numbers, text.parse_strict_number("x")
    ) == [-150, *[None] * 4]


def test_is_json_object_accepts_only_a_single_well_formed_object(spark):
    invalid = [
        "{},{}",
        "{}] x",
        "{},0]",
        '{"a": NaN}',
        '{"a": "\t"}',
        '{"a": 1,}',
        "null",
        None,
    ]
    actual = evaluate_expression(
        spark, "string", [' {"a": [1]}\n', *invalid], is_json_object("x")
    )
    assert actual == [True, *[False] * len(invalid)]


@pytest.mark.parametrize("degrees", [1, 2, 7, 300, 9_999, 10_000, 80_000])
def test_t_p_value_matches_numerical_integration(degrees):
    for t in (0.0, 0.4, 1.7, -2.5, 6.0):
        assert t_p_value(t, degrees) == pytest.approx(
            brute_force.t_two_sided_p_value(t, degrees), rel=1e-5
        )


def test_t_critical_and_f_tail_match_known_values():
    assert t_critical(0.05, 1) == pytest.approx(12.7062047362)
    assert t_critical(0.05, 10**12) == pytest.approx(1.9599639845)
    for degrees in (5, 1000, 10**8):
        assert f_tail(3.0, 2, degrees) == pytest.approx(
            (1 + 6 / degrees) ** (-degrees / 2)
        )


@pytest.mark.parametrize(
    ("link", "expected"),
    [
        ("", "http://a/b/c?q"),
        ("#f", "http://a/b/c?q"),
        ("?", "http://a/b/c?"),
        ("x//y", "http://a/b/x//y"),
        ("//h/../z", "http://h/z"),
        ("HTTP://H/a/./b#c", "HTTP://H/a/b"),
        ("mailto:x@example.org", "mailto:x@example.org"),
    ],
)
def test_links_are_resolved_but_not_normalised(link, expected):
    assert resolve_url("http://a/b/c?q", link) == expected


@NO_DEADLINE
@given(
    st.lists(st.sampled_from(["g", ".", ".."]), min_size=1),
    st.sampled_from(["", "/", "/b/c"]),
)
def test_dot_segment_resolution_matches_urljoin(segments, base_path):
    base = f"http://a{base_path}"
    link = "/".join(segments)
    assert resolve_url(base, link) == urljoin(base, link)
