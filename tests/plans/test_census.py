"""Test census reports against SQL, exact models against NumPy, and other models by held-out accuracy."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import stddev
from quern.plans.census import duckdb_sql as sql
from quern.plans.census import jobs, rates
from quern.plans.census.records import RECORD_SCHEMA
from quern.sources.csv_files import write_csv
from quern.sources.tables import read_table
from tests.brute_force import build_design_matrix, fit_ridge_logistic, roc_area, sigmoid
from tests.helpers import assert_matches_sql

SQL_BY_JOB = {
    jobs.census_column_profile: sql.COLUMN_PROFILE,
    jobs.census_education_rates: sql.EDUCATION_RATES,
    jobs.census_incomplete_records: sql.INCOMPLETE_RECORDS,
    jobs.census_label_agreement: sql.LABEL_AGREEMENT,
    jobs.census_feature_encoding: sql.NAMED_FEATURES,
    jobs.census_cv_folds: sql.FOLDS,
    jobs.census_score_curves: sql.SCORE_CURVES,
    jobs.census_classification_report: sql.BASELINE_REPORT,
}
MODEL_JOBS = (
    jobs.census_model_tuning,
    jobs.census_tree_models,
    jobs.census_partial_dependence,
    jobs.census_tree_tuning,
    jobs.census_income_models,
    jobs.census_tuned_logistic,
    jobs.census_logistic_weights,
    jobs.census_decision_surface,
)
WIDE_JOBS = (jobs.census_feature_encoding, jobs.census_logistic_weights)


def make_person(index, income, **overrides):
    """Build a synthetic record. Columns vary little, and some hold a single category or empty strings."""
    record = {
        "age": 20.0 + index % 7,
        "workclass": [" Town", "Town", " ?", ""][index % 4],
        "fnlwgt": 1000.0 + index,
        "education": [" School", " College"][index % 2],
        "education_num": 1.0 + index % 2,
        "marital_status": [" Never-married", " Married-x", " WIDOWED"][
            min(index % 8, 2)
        ],
        "occupation": ["ﬁeld", "😀", " Desk"][index % 3],
        "relationship": " Partner",
        "race": " A",
        "sex": " X",
        "capital_gain": -0.0 if index % 2 else 0.0,
        "capital_loss": 0.0,
        "hours_per_week": 0.1,
        "native_country": " Here",
        "income": income,
    }
    return (2**33 + index, *(record | overrides).values())


def write_census_table(write_tables, rows):
    return write_tables(census=(rows, f"person_id bigint, {RECORD_SCHEMA}"))


@pytest.fixture(scope="module")
def odd_dir(write_tables):
    rows = [
        make_person(n, [" >50K", " <=50K", ">50K", ">50k", "other"][n % 5])
        for n in range(24)
    ]
    rows += [
        make_person(24, None, occupation=None, education=None),
        make_person(25, ">50K", age=math.nan, marital_status=None),
        make_person(26, ">50K", fnlwgt=math.inf),
    ]
    return write_census_table(write_tables, rows)


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def runs(request, run_jobs):
    return run_jobs(request.getfixturevalue(request.param), SQL_BY_JOB)


@pytest.fixture(scope="module")
def models(data_dir, run_jobs):
    explanation_jobs = [jobs.census_feature_importance, jobs.census_tree_leaves]
    return run_jobs(data_dir, [*MODEL_JOBS, *explanation_jobs])


@pytest.fixture(scope="module")
def examples(data_dir):
    return build_design_matrix(data_dir)


@pytest.fixture(scope="module")
def optimum(examples):
    x, y = examples
    return fit_ridge_logistic(x.values, y.values, 0.01 * len(x) * x.var().values)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql(runs, job):
    assert_matches_sql(runs[job], SQL_BY_JOB[job], runs.data_dir)


def test_occupation_rates_view_over_csv_matches_sql(spark, runs, tmp_path):
    csv_dir = str(tmp_path / "csv")
    csv_options = {"nullValue": "NULL"}
    write_csv(
        read_table(spark, runs.data_dir, "census").drop("person_id"),
        csv_dir,
        **csv_options,
    )
    rates.occupation_rates_from_files(spark, csv_dir, view="rates_view", **csv_options)
    assert_matches_sql(
        spark.sql("SELECT * FROM rates_view"), sql.OCCUPATION_RATES, runs.data_dir
    )


def test_logistic_weights_converge_to_optimum(models, examples, optimum):
    weights = models[jobs.census_logistic_weights].frame().set_index("feature")
    x, _ = examples
    assert weights.weight["intercept"] == pytest.approx(optimum[0], abs=1e-6)
    assert np.allclose(
        weights.scaled_weight[x.columns], optimum[1:] * x.std(), atol=1e-7
    )
    assert weights.dropna().sort_values("place").weight.abs().is_monotonic_decreasing


def test_decision_surface(models, examples):
    x = examples[0][list(jobs.TWO_FEATURES)].values
    model = fit_ridge_logistic(x, examples[1].values, np.ones(2))
    grid = models[jobs.census_decision_surface].frame()
    axes = np.linspace(x.min(axis=0) - 0.5, x.max(axis=0) + 0.5, 100)
    assert len(grid.groupby(["i", "j"])) == 10_000
    assert np.allclose(grid.x, axes[grid.i, 0]) and np.allclose(grid.y, axes[grid.j, 1])
    assert np.allclose(
        grid.probability, sigmoid(model, grid[["x", "y"]].values), atol=1e-8
    )


def test_tuned_logistic_is_refitted_on_training_set(models, examples):
    scored = models[jobs.census_tuned_logistic].frame().set_index("person_id")
    x = examples[0].loc[scored.index, list(jobs.TWO_FEATURES)].values
    is_train = ~scored.is_test.values
    cv_scores = models.report(jobs.census_tuned_logistic, "cross_validation")
    best_c = min(cv_scores, key=lambda row: (-round(row["score"], 12), row["c"]))["c"]
    model = fit_ridge_logistic(
        x[is_train], scored.label.values[is_train], np.ones(2) / best_c
    )

    assert len(cv_scores) == 5 and set(scored.best_c) == {best_c}
    assert scored.is_test.mean() == pytest.approx(0.2, abs=0.03)
    assert np.allclose(scored.probability, sigmoid(model, x), atol=1e-8)


def test_tuned_logistic_accepts_custom_target_and_metric(spark, small_data_dir):
    def compute_negative_stddev(scored, by):
        return scored.groupBy(*by).agg((-stddev("probability")).alias("score"))

    scored_df = jobs.census_tuned_logistic(
        spark,
        small_data_dir,
        ["age"],
        "sex",
        "Male",
        [1e-4, 5],
        standardize=True,
        measure=compute_negative_stddev,
    )
    assert {row.best_c for row in scored_df.collect()} == {1e-4}


def test_income_models_outperform_education_baseline(models, examples):
    reported = {
        row["model"]: row
        for row in models.report(jobs.census_income_models, "test_areas")
    }
    for name, scored in models[jobs.census_income_models].frame().groupby("model"):
        test_set = scored[scored.is_test]
        positive_rate = scored.label[~scored.is_test].mean()
        auc = roc_area(test_set.probability, test_set.label)
        assert len(scored) == len(examples[0])
        assert auc > roc_area(
            examples[0].education_num[test_set.person_id], test_set.label
        )
        assert reported.pop(name)["roc_area"] == pytest.approx(auc)
        assert np.allclose(
            scored.threshold, positive_rate if name == "logistic" else 0.5
        )
        assert (scored.prediction == (scored.probability > scored.threshold)).all()
    assert not reported


def test_tree_models_outperform_majority_class_baseline(models):
    scored = models[jobs.census_tree_models].frame()
    test_set = scored[scored.is_test]
    accuracy = (test_set.label == test_set.prediction).groupby(test_set.model).mean()
    reported = models.report(jobs.census_tree_models, "test_accuracy")
    assert len(accuracy) == 3 and (accuracy > 1 - test_set.label.mean()).all()
    assert {row["model"]: row["accuracy"] for row in reported} == pytest.approx(
        accuracy.to_dict()
    )
    assert scored[scored.model == "tree"].probability.nunique() <= 64


def test_tree_tuning_selects_intermediate_depth(models, examples):
    trials = models[jobs.census_tree_tuning].frame()
    [best_trial] = trials[trials.is_best].itertuples()
    assert len(trials) == 12 and trials.test_accuracy.count() == 1
    assert (
        best_trial.cv_accuracy == trials.cv_accuracy.max()
        and 1 < best_trial.max_depth < 26
    )
    assert best_trial.test_accuracy > 1 - examples[1].mean()


def test_tuned_models_outperform_education_baseline(models, examples):
    trials = models[jobs.census_model_tuning].frame().sort_values("setting")
    best_trials = trials.loc[trials.groupby("model").cv_auc.idxmax()]
    assert len(trials) == 36 and trials.is_best.sum() == trials.test_auc.count() == 2
    assert best_trials.is_best.all()
    assert (
        best_trials.test_auc > roc_area(examples[0].education_num, examples[1])
    ).all()
    assert len(models.report(jobs.census_model_tuning, "test_classes")) == 8


def test_each_record_belongs_to_exactly_one_leaf(models, examples):
    x, y = examples
    match_counts = np.zeros(len(x))
    for leaf in models[jobs.census_tree_leaves].rows:
        in_leaf = np.ones(len(x), dtype=bool)
        for feature, operator, threshold in (
            condition.rsplit(" ", 2) for condition in leaf.conditions
        ):
            in_leaf &= (x[feature] <= float(threshold)) == (operator == "<=")
        assert (leaf.n_rows, leaf.n_positive) == (in_leaf.sum(), y[in_leaf].sum())
        assert (
            leaf.prediction == (y[in_leaf].mean() > 0.5)
            and 1 <= len(leaf.conditions) <= 6
        )
        match_counts += in_leaf
    assert (match_counts == 1).all()


def test_feature_importance(models, examples):
    for _, ranked in models[jobs.census_feature_importance].frame().groupby("model"):
        ranked = ranked.sort_values("place")
        assert set(ranked.feature) == set(examples[0].columns)
        assert ranked.importance.sum() == pytest.approx(1)
        assert (
            ranked.importance.is_monotonic_decreasing
            and ranked.feature.iloc[0] != "fnlwgt"
        )


def test_partial_dependence(models, examples, optimum):
    curve = models[jobs.census_partial_dependence].frame().sort_values("point")
    x = examples[0]
    expected = [sigmoid(optimum, x.assign(age=age).values).mean() for age in curve.age]
    assert list(curve.age) == sorted(x.age.unique())
    assert np.allclose(curve.logistic_mean, expected, atol=1e-8)
    assert curve.forest_mean.between(0.05, 0.5).all()


def test_importance_stddev_across_trees_is_within_bounds(models):
    importances = models[jobs.census_feature_importance].frame()
    forest = importances[importances.model == "forest"]
    assert ((importances.spread > 0) == (importances.importance > 0)).all()
    assert (forest.spread**2 <= forest.importance * (1 - forest.importance)).all()


def test_ensemble_tuning_varies_all_hyperparameters(spark, small_data_dir):
    trials = jobs.census_ensemble_tuning(spark, small_data_dir).toPandas()
    distinct_counts = trials.groupby("model")[
        ["trees", "depth", "learning_rate", "sampling_rate"]
    ].nunique()
    assert (distinct_counts.drop("forest") >= 2).all(axis=None) and len(
        distinct_counts
    ) == 4
    assert (trials.groupby("model").trees.max() >= 100).all()
    best_trials = trials[trials.is_best]
    assert sorted(best_trials.place) == [1, 2, 3, 4]
    assert (
        best_trials.cv_accuracy > 1 - build_design_matrix(small_data_dir)[1].mean()
    ).all()


def test_high_cardinality_categorical_feature(write_tables, run_jobs):
    rows = [
        make_person(n, ">50K" if n % 7 < 2 else "<=50K", occupation=f"job {n % 6000}")
        for n in range(7000)
    ]
    wide_runs = run_jobs(write_census_table(write_tables, rows), WIDE_JOBS)
    assert_matches_sql(
        wide_runs[jobs.census_feature_encoding], sql.NAMED_FEATURES, wide_runs.data_dir
    )

    # At the optimum, the mean loss gradient and the penalty gradient sum to zero for each feature.
    entries, weights = (wide_runs[job].frame() for job in WIDE_JOBS)
    weights = weights.set_index("feature")
    person_ids = entries.person_id
    terms = entries.feature_value * entries.feature.map(weights.weight)
    margin = terms.groupby(person_ids).transform("sum") + weights.weight["intercept"]
    neg_gradients = (
        entries.feature_value * (entries.label - 1 / (1 + np.exp(-margin))) / len(rows)
    )
    nonzero = weights.dropna().query("weight != 0")
    feature_std = nonzero.scaled_weight / nonzero.weight
    scaled_neg_gradient = (
        neg_gradients.groupby(entries.feature).sum()[nonzero.index] / feature_std
    )
    assert len(nonzero) > 6000 and np.allclose(
        scaled_neg_gradient / 0.01, nonzero.scaled_weight, atol=5e-4
    )


@pytest.mark.parametrize("positives", [0, 4])
def test_missing_or_rare_class_drops_no_rows(write_tables, run_jobs, positives):
    rows = [
        make_person(index, ">50K" if index < positives else "<=50K")
        for index in range(30)
    ]
    expected = {jobs.census_income_models: 60, jobs.census_tree_tuning: 12}
    if not positives:
        expected = dict.fromkeys(MODEL_JOBS, 0) | expected
        expected |= {jobs.census_tree_models: 90, jobs.census_model_tuning: 36}
    runs = run_jobs(write_census_table(write_tables, rows), expected)
    assert {job: len(runs[job].rows) for job in expected} == expected
    assert positives or {
        row.probability for row in runs[jobs.census_tree_models].rows
    } == {0}
