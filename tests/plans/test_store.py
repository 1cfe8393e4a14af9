"""Test store statistics against reference SQL, and regressions and outlier detectors against NumPy."""

import math
from datetime import date
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from quern.plans.store import duckdb_sql as sql
from quern.plans.store import jobs
from quern.plans.store.regressions import PREDICTORS
from tests.brute_force import (
    verify_centroids,
    dbscan,
    pairwise_distances,
    t_two_sided_p_value,
)
from tests.helpers import assert_matches_sql, assert_rows, run_sql

ORDER_SCHEMA = """row_id bigint, order_date date, city string, category string, sub_category string,
    product_name string, sales_amount double, quantity int, discount double, profit double"""
SQL_BY_JOB = {
    jobs.store_reconstruction_outliers: sql.RECONSTRUCTION_OUTLIERS,
    jobs.store_column_profile: sql.COLUMN_PROFILE,
    jobs.store_correlations: sql.CORRELATIONS,
    jobs.store_histograms: sql.HISTOGRAMS,
    jobs.store_density_curves: sql.DENSITY_CURVES,
    jobs.store_daily_means: sql.DAILY_MEANS,
    jobs.store_trend_lines: sql.TREND_LINES,
    jobs.store_sigma_outliers: sql.SIGMA_OUTLIERS,
}
DETECTOR_JOBS = (
    jobs.store_isolation_outliers,
    jobs.store_detector_comparison,
    jobs.store_cluster_outliers,
)
REGRESSION_JOBS = (
    jobs.store_profit_regression,
    jobs.store_refit_without_outliers,
    jobs.store_regression_influence,
    jobs.store_residual_quantiles,
    jobs.store_formula_regression,
    jobs.store_model_comparison,
)
TERMS = ("intercept", *PREDICTORS)


def order(row_id, sales, quantity, discount, profit, sub_category=None):
    order_date = date(2020, 1, 1 + row_id % 3) if row_id % 11 else None
    category = ["Home", "", "a_=b", None][row_id % 4]
    return (
        row_id,
        order_date,
        "Town",
        category,
        sub_category,
        "Thing",
        sales,
        quantity,
        discount,
        profit,
    )


@pytest.fixture(scope="module")
def odd_dir(write_tables):
    rng = np.random.default_rng(3)
    rows = [
        order(n, rng.gamma(2, 50), n % 5, n % 7 / 10, rng.normal(10, 5), "Mixed")
        for n in range(120)
    ]
    rows += [order(200 + n, 50.0, 1, 0.1, 0.3, "Same") for n in range(60)]
    rows += [
        order(300, 9000.0, 2, 0.5, -400.0, "Alone"),
        order(301, 0.0, 2, -0.0, 300.0, "Level"),
        order(302, -5.0, None, 0.2, 300.0, "Level"),
        order(304, math.inf, 1, None, math.nan),
    ]
    return write_tables(store_orders=(rows, ORDER_SCHEMA))


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def runs(request, run_jobs):
    input_dir = request.getfixturevalue(request.param)
    return run_jobs(input_dir, [*DETECTOR_JOBS, *SQL_BY_JOB, *REGRESSION_JOBS])


@pytest.fixture(scope="module")
def orders(runs):
    df = pd.read_parquet(f"{runs.data_dir}/store_orders.parquet").set_index("row_id")
    return df.sort_index().replace([math.inf, -math.inf], math.nan)


@pytest.fixture(scope="module")
def usable(orders):
    return orders.dropna(subset=["profit", *PREDICTORS])


def fit_ols(df, predictors=PREDICTORS):
    """Regress profit on the predictors and return the design matrix, coefficients and residuals."""
    x = np.column_stack([np.ones(len(df)), df[list(predictors)]])
    coefficients = np.linalg.lstsq(x, df.profit)[0]
    return x, coefficients, df.profit.values - x @ coefficients


def studentize(x, residuals):
    leverage = (np.linalg.qr(x)[0] ** 2).sum(axis=1)
    variance = (residuals @ residuals - residuals**2 / (1 - leverage)) / (len(x) - 5)
    return leverage, residuals / np.sqrt(variance * (1 - leverage))


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql(runs, job):
    assert_matches_sql(runs[job], SQL_BY_JOB[job], runs.data_dir)


def test_coefficient_table(runs, usable):
    x, coefficients, residuals = fit_ols(usable)
    dof = len(x) - 4
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(x.T @ x)) * (residuals @ residuals) / dof
    )
    actual = (
        runs[jobs.store_profit_regression].frame().set_index("term").loc[list(TERMS)]
    )

    assert np.allclose(actual.estimate, coefficients) and np.allclose(
        actual.std_error, std_errors
    )
    p_values = [t_two_sided_p_value(t, dof) for t in coefficients / std_errors]
    assert np.allclose(actual.p_value, p_values, atol=1e-8)
    critical_values = (actual.ci_high - actual.ci_low) / 2 / std_errors
    assert np.allclose(
        [t_two_sided_p_value(t, dof) for t in critical_values], 0.05, atol=1e-8
    )
    [fit_stats] = runs.report(jobs.store_profit_regression, "fit")
    assert fit_stats["r2"] == pytest.approx(
        1 - residuals.var() / usable.profit.values.var()
    )


def test_influence_and_residual_quantiles(runs, usable):
    x, _, residuals = fit_ols(usable)
    leverage, studentized = studentize(x, residuals)
    actual = runs[jobs.store_regression_influence].frame().sort_values("row_id")
    pearson = residuals / math.sqrt(residuals @ residuals / (len(x) - 4))
    expected = [
        usable.index,
        usable.profit - residuals,
        residuals,
        leverage,
        pearson,
        studentized,
    ]

    assert np.allclose(actual.iloc[:, :6], np.column_stack(expected))
    for row in actual.nsmallest(40, "p_value").iloc[::4].itertuples():
        p_value = t_two_sided_p_value(row.studentized, len(x) - 5)
        assert row.p_value == pytest.approx(p_value, rel=1e-4, abs=1e-100)
        assert row.bonferroni_p == pytest.approx(min(1, len(x) * p_value), abs=1e-6)
    quantiles = [
        (pct, np.percentile(residuals, pct), NormalDist().inv_cdf(pct / 100))
        for pct in range(1, 100)
    ]
    assert_rows(runs[jobs.store_residual_quantiles], quantiles, 1e-8)


def test_refit_without_outliers(runs, usable):
    x, _, residuals = fit_ols(usable)
    expected = []
    for stage, df in (
        ("all", usable),
        ("trimmed", usable[abs(studentize(x, residuals)[1]) < 3]),
    ):
        _, coefficients, refit_residuals = fit_ols(df)
        adjusted_r2 = (
            1 - refit_residuals @ refit_residuals / (len(df) - 4) / df.profit.var()
        )
        terms = zip(TERMS, coefficients, strict=True)
        expected += [(stage, *term, len(df), adjusted_r2) for term in terms]
    assert_rows(runs[jobs.store_refit_without_outliers], expected, 1e-8)


def test_nested_models(runs, usable):
    df = usable.assign(
        crossed=usable.sales_amount * usable.discount, squared=usable.discount**2
    )
    n = len(df)
    tss = df.profit.var() * (len(df) - 1)
    expected = []
    prev_rss = None
    for k in (1, 3, 5):
        rss = (fit_ols(df, [*PREDICTORS, "crossed", "squared"][:k])[2] ** 2).sum()
        ess, variance = tss - rss, rss / (n - k - 1)
        aic = n * (math.log(2 * math.pi * rss / n) + 1) + 2 * (k + 1)
        fit_stats = (ess / tss, 1 - variance / tss * (n - 1), ess / k / variance, aic)
        expected.append(
            (
                k,
                n,
                rss,
                ess,
                tss,
                *fit_stats,
                prev_rss and (prev_rss - rss) / 2 / variance,
            )
        )
        prev_rss = rss
    assert_rows(runs[jobs.store_model_comparison], expected, 1e-8)


def test_formula_without_intercept(runs, orders):
    df = orders[orders.sales_amount > 0].dropna(
        subset=["category", "profit", "discount"]
    )
    x = pd.get_dummies(df[["category", "discount"]], prefix_sep="=", dtype=float)
    x["log_sales"] = np.log(df.sales_amount)
    estimates = zip(x.columns, np.linalg.lstsq(x, df.profit)[0], strict=True)
    assert_rows(
        runs[jobs.store_formula_regression], [(*e, len(x)) for e in estimates], 1e-8
    )


def test_cluster_outliers(runs, orders):
    points = orders[["discount", "profit"]].dropna().values
    points = (points - points.min(axis=0)) / np.ptp(points, axis=0)
    actual = runs[jobs.store_cluster_outliers].frame().sort_values("row_id")
    centroid_dists = pairwise_distances(
        points, verify_centroids(points, actual.cluster_id, 8)
    )
    assigned_dists = centroid_dists[np.arange(len(points)), actual.cluster_id]
    large_cluster_dists = centroid_dists[
        :, actual.cluster_id[actual.is_large].unique()
    ].min(axis=1)

    assert actual.is_large.mean() >= 0.9
    assert np.allclose(
        actual.score, np.where(actual.is_large, assigned_dists, large_cluster_dists)
    )
    assert (actual.is_outlier == (actual.score > actual.score.quantile(0.99))).all()


def test_isolation_scores_are_higher_for_extreme_values(runs, orders):
    feature_sets = (
        runs[jobs.store_isolation_outliers]
        .frame()
        .set_index("row_id")
        .groupby("feature_set")
    )
    assert len(feature_sets) == 3
    for name, scores_df in feature_sets:
        columns = ["discount", "profit"] if name == "discount_profit" else [name]
        df = orders[columns].dropna().join(scores_df, how="outer")
        values = df[columns[-1]]
        is_extreme = (values - values.mean()).abs() > 3 * values.std()
        assert df.notna().all(axis=None) and df.score.between(0, 1, "right").all()
        assert df.score[is_extreme].min() > df.score[~is_extreme].quantile(0.9)
        assert (df.groupby(columns).score.nunique() == 1).all()
        assert (df.is_outlier == (df.score > df.score.quantile(0.99))).all()
    assert len(runs.report(jobs.store_isolation_outliers, "score_curves")) == 200
    outliers = runs.report(jobs.store_isolation_outliers, "extreme_outliers")
    assert outliers and all(
        row.get("city") == orders.city[row["row_id"]] for row in outliers
    )


def test_detector_comparison_matches_individual_jobs(runs):
    isolation_df = runs[jobs.store_isolation_outliers].frame()
    detector_dfs = {
        "cluster": runs[jobs.store_cluster_outliers].frame(),
        "isolation": isolation_df[isolation_df.feature_set == "discount_profit"],
        "reconstruction": runs[jobs.store_reconstruction_outliers].frame(),
    }
    flags = pd.DataFrame(
        {name: df.set_index("row_id").is_outlier for name, df in detector_dfs.items()}
    )
    votes, expected = flags.sum(axis=1), []
    for name, is_outlier in flags.items():
        counts = [
            int(mask.sum())
            for mask in (is_outlier, ~is_outlier, is_outlier & (votes == 1), votes == 3)
        ]
        expected.append(
            (name, len(is_outlier), detector_dfs[name].score.quantile(0.99), *counts)
        )
    assert_rows(runs[jobs.store_detector_comparison], expected)
    assert len(runs.report(jobs.store_detector_comparison, "score_grid")) == 30_000


def test_collinear_predictors_are_reported_and_produce_no_rows(write_tables, run_jobs):
    rows = [order(n, 0.1 * n + 7, n, 0.3, float(n % 4)) for n in range(30)]
    collinear_runs = run_jobs(
        write_tables(store_orders=(rows, ORDER_SCHEMA)), REGRESSION_JOBS
    )
    assert [row.k for row in collinear_runs[jobs.store_model_comparison].rows] == [1]
    assert not any(collinear_runs[job].rows for job in REGRESSION_JOBS[:-1])
    assert (
        "collinear"
        in collinear_runs.report(jobs.store_profit_regression, "problems")[0]["problem"]
    )


def test_density_clusters_match_brute_force_dbscan(spark, small_data_dir):
    query = "SELECT row_id, discount, profit FROM store_orders WHERE isfinite(discount + profit)"
    ids, *columns = zip(*sorted(run_sql(query, small_data_dir)[1]), strict=True)
    scaled = np.transpose(
        [(np.array(column) - min(column)) / np.ptp(column) for column in columns]
    )
    expected = [
        (radius, row_id, point_type, ids[seed_index] if seed_index >= 0 else -1)
        for radius in (0.01, 0.1, 0.5)
        for row_id, (point_type, seed_index) in zip(
            ids, dbscan(scaled, radius), strict=True
        )
    ]
    assert_rows(jobs.store_density_clusters(spark, small_data_dir), expected)
