"""Test market payloads against reference SQL and time series models against NumPy fits."""

import json
import math
from dataclasses import replace
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from quern.operators.cleaning import drop_incomplete_rows
from quern.operators.timeseries.forecasting import rolling_backtest
from quern.plans.prices import analysis, jobs, payloads
from quern.plans.prices import duckdb_sql as sql
from quern.sources.csv_files import write_csv
from quern.sources.tables import read_table
from tests.helpers import assert_rows, run_sql

SQL_BY_JOB = {
    jobs.price_payload_ingest: sql.DAILY_BARS,
    jobs.price_year_summary: sql.YEAR_SUMMARY,
    jobs.price_rolling_features: sql.ROLLING_FEATURES,
    jobs.price_training_windows: sql.TRAINING_WINDOWS,
}


def backtest(spark, data_dir):
    return analysis.backtest(
        drop_incomplete_rows(read_table(spark, data_dir, "daily_prices"))
    ).rows


MODEL_JOBS = (
    jobs.price_window_forecast,
    jobs.price_forecast_errors,
    jobs.price_order_selection,
    jobs.price_autocorrelation,
    jobs.price_unit_root_test,
    jobs.price_ar_model,
    backtest,
)


def make_response(fetch_id, day, header, rows, status=200, ticker="X"):
    body = json.dumps(
        {"dataset": {"dataset_code": ticker, "column_names": header, "data": rows}}
    )
    return fetch_id, "api", datetime(2023, 3, day), status, "application/json", body


# Synthetic API responses, including failed and truncated ones.
RESPONSES = [
    make_response(
        1,
        2,
        ["Close", "Date"],
        [[9, "2017-01-03"], [3, "2017-01-03"], [1, "2017-02-30"]],
    ),
    make_response(
        2,
        1,
        ["Date", "Open", "High", "Low", "Close", "Traded Volume"],
        [
            ["2016-12-31", 1, 1, 1, 100, 1],
            ["2017-01-02", 1.5, 4, "n/a", 2, 10],
            ["2017-01-03", 7, 7, 7, 7, 7],
            ["2017-01-04", 2, 5, 1e0, None, 15],
            ["2017-01-05", "NaN", True, None, 8],
            ["2017-1-6", 1],
            [],
            None,
            7,
            {"Date": "2017-01-09"},
        ],
    ),
    make_response(3, 3, ["Date"], [["2017-01-02"]], status=429),
    make_response(4, 3, ["Date"], [["2017-01-02"]], ticker=None),
    (
        *make_response(5, 3, [], [])[:-1],
        '{"dataset": {"dataset_code": "X", "data": [["2017-',
    ),
]


def make_edge_case_prices():
    """Build multi-span price series with gaps, duplicates, missing values and degenerate shapes."""
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(4, 160))
    series_specs = {
        "WALK": (100 + noise[0].cumsum(), 40),
        "SPARSE": (50 + noise[1], 700),
        "CURVED": (900 + noise[2].cumsum().cumsum(), 30),
        "SHORT": (10 + noise[3, :28], 1),
        "FLAT": (np.full(90, 0.1), 50),
        "LINE": (1 + 0.25 * np.arange(90), 50),
        "LINE_BUT_FOR_ROUNDING": (1 + 0.01 * np.arange(70), 50),
        "SINGLE": (np.ones(1), 1),
    }
    rows = [
        (
            ticker,
            date(1960, 1, 1) + timedelta(step * interval_days),
            value,
            1.0,
            1.0,
            value + 1,
            5,
        )
        for ticker, (values, interval_days) in series_specs.items()
        for step, value in enumerate(values.round(2))
    ]
    invalid_rows = [
        ("WALK", date(1960, 1, 2), 5.0, None, 1.0, 1.0, 5),
        ("WALK", date(1960, 1, 3), math.nan, 1.0, 1.0, 1.0, 5),
        ("WALK", date(1960, 1, 4), 5.0, 1.0, math.inf, 1.0, 5),
    ]
    return rows[::-1] + rows[:9] + invalid_rows


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def runs(request, run_jobs):
    return run_jobs(request.getfixturevalue(request.param), [*MODEL_JOBS, *SQL_BY_JOB])


@pytest.fixture(scope="module")
def series(runs):
    """Return (ticker, dates, values, training set size) for each ticker."""
    _, rows = run_sql(
        f"""WITH {sql.SERIES}
        SELECT ticker, list(trade_date ORDER BY step), list(open_price ORDER BY step)
        FROM series GROUP BY ticker""",
        runs.data_dir,
    )
    return [
        (ticker, dates, np.array(values), len(dates) * 4 // 5)
        for ticker, dates, values in rows
    ]


def iter_levels_and_diffs(series):
    for ticker, _, values, train_size in series:
        yield ticker, "level", values[:train_size]
        yield ticker, "change", np.diff(values[:train_size])


def build_lag_matrix(values, lags, start):
    return np.array([values[t - lags : t][::-1] for t in range(start, len(values))])


def fit_ols(x, y):
    """Return the OLS coefficients and residual sum of squares, or None if x is rank deficient."""
    coefficients, _, rank, _ = np.linalg.lstsq(x, y, rcond=1e-9)
    return (
        (coefficients, ((y - x @ coefficients) ** 2).sum())
        if rank == x.shape[1]
        else None
    )


def fit_autoregression(values):
    diffs = np.diff(values)
    fit = (
        fit_ols(build_lag_matrix(diffs, 5, 5), diffs[5:]) if len(diffs) >= 25 else None
    )
    return fit and (*fit, values[-1] + fit[0] @ diffs[:-6:-1])


def dickey_fuller(values):
    diffs = np.diff(values)
    max_lag = math.ceil(12 * (len(values) / 100) ** 0.25)

    def build_design(lags, start):
        columns = [
            np.ones(len(diffs) - start),
            values[start:-1],
            build_lag_matrix(diffs, lags, start),
        ]
        return np.column_stack(columns), diffs[start:]

    fits = (
        [fit_ols(*build_design(lags, max_lag)) for lags in range(max_lag + 1)]
        if len(values) >= 40
        else [0]
    )
    if not all(fits):
        return None
    n = len(diffs) - max_lag
    lags = int(
        np.argmin([n * math.log(rss / n) + 2 * k for k, (_, rss) in enumerate(fits)])
    )
    x, y = build_design(lags, lags)
    coefficients, rss = fit_ols(x, y)
    std_error = math.sqrt(rss / (len(y) - lags - 2)) * np.linalg.norm(
        np.linalg.pinv(x)[1]
    )
    return lags, len(y), coefficients[1] / std_error


def test_multi_step_forecast_matches_fitted_ar_model(spark, small_data_dir):
    prices = (
        drop_incomplete_rows(read_table(spark, small_data_dir, "daily_prices"))
        .distinct()
        .toPandas()
    )
    expected = []
    for ticker, _, *phi, variance, _ in jobs.price_ar_model(
        spark, small_data_dir
    ).collect():
        ticker_prices = prices[prices.ticker == ticker].sort_values("trade_date")
        values = list(ticker_prices.open_price)
        psi_weights = [0.0] * 5
        for horizon in range(1, 8):
            values.append(values[-1] + np.diff(values)[:-6:-1] @ phi)
            psi_weights.append(1 + np.dot(psi_weights[:-6:-1], phi))
            forecast = float(values[-1])
            std_error = float(np.sqrt(variance * np.square(psi_weights).sum()))
            interval = forecast - 1.96 * std_error, forecast + 1.96 * std_error
            expected.append(
                (
                    ticker,
                    horizon,
                    ticker_prices.trade_date.max(),
                    forecast,
                    std_error,
                    *interval,
                )
            )
    assert expected
    assert_rows(jobs.price_multi_step_forecast(spark, small_data_dir, days=7), expected)
