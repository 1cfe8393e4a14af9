"""DuckDB reference queries for the census jobs that do not train a model."""

from quern.plans.census.records import CATEGORICAL, NUMERIC


def _unpivot_sql(
    columns: tuple[str, ...], name_col: str, value_col: str, template: str = "{}"
) -> str:
    value_exprs = ", ".join(template.format(column) for column in columns)
    return (
        f"unnest({list(columns)}) AS {name_col}, unnest([{value_exprs}]) AS {value_col}"
    )


def _rounded_rate_sql(condition: str) -> str:
    return f"(200 * count(*) FILTER ({condition}) + count(*)) // (2 * count(*)) / 100"


LABELLED_RECORDS = f"""
usable AS MATERIALIZED (
    SELECT *, (trim(income, ' ') = '>50K')::INT AS label FROM census
    WHERE COLUMNS(*) IS NOT NULL AND {" AND ".join(f"isfinite({name})" for name in NUMERIC)})
"""
NEVER_MARRIED_RATE = _rounded_rate_sql("status = 'Never-married'")
PEOPLE = """
people AS (
    SELECT trim(occupation, ' ') AS occupation, trim(education, ' ') AS education,
           trim(marital_status, ' ') AS status, trim(relationship, ' ') AS relationship,
           trim(income, ' ') AS income
    FROM census)
"""

OCCUPATION_RATES = f"""
WITH {PEOPLE}
SELECT occupation, count(*) AS people,
       {_rounded_rate_sql("starts_with(status, 'Married-')")} AS married_rate,
       {_rounded_rate_sql("contains(lower(status), 'widow')")} AS widow_rate,
       {_rounded_rate_sql("status = 'Divorced'")} AS divorce_rate,
       {_rounded_rate_sql("status = 'Separated'")} AS separated_rate,
       {NEVER_MARRIED_RATE} AS bachelor_rate,
       count(*) FILTER (income = '>50K') / count(*) AS high_income_rate
FROM people GROUP BY occupation
"""

EDUCATION_RATES = f"""
WITH {PEOPLE},
occupations AS (SELECT occupation, {NEVER_MARRIED_RATE} AS rate FROM people GROUP BY occupation),
educations AS (
    SELECT education, count(*) AS n, {NEVER_MARRIED_RATE} AS bachelor_rate, max(rate) AS top_rate
    FROM people LEFT JOIN occupations USING (occupation) GROUP BY education)
SELECT education, n AS people, bachelor_rate, bachelor_rate = max(bachelor_rate) OVER () AS is_top,
       top_rate AS top_occupation_rate
FROM educations
"""

COLUMN_PROFILE = " UNION ALL BY NAME ".join(
    [f"""
SELECT '{name}' AS column_name, 'double' AS data_type, count(x) AS n_present,
       count(*) - count(x) AS n_missing, count(DISTINCT x) AS n_distinct, avg(x) AS mean,
       stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
       median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (SELECT if(isfinite({name}), {name}, NULL) AS x FROM census)
""" for name in NUMERIC]
    + [f"""
SELECT '{name}' AS column_name, 'string' AS data_type, count(x) AS n_present,
       count(*) - count(x) AS n_missing, count(DISTINCT x) AS n_distinct
FROM (SELECT nullif(nullif(trim({name}, ' '), ''), '?') AS x FROM census)
""" for name in (*CATEGORICAL, "income")]
)

INCOMPLETE_RECORDS = f"""
SELECT person_id,
       list_filter(json_keys(record), lambda name: (record ->> name) IS NULL
           OR name IN {NUMERIC} AND NOT isfinite(try_cast(record ->> name AS DOUBLE)))
           AS missing_columns
FROM (SELECT person_id, to_json(census) AS record FROM census) WHERE len(missing_columns) > 0
"""

LABEL_AGREEMENT = f"""
WITH {PEOPLE},
sized AS (
    SELECT count(*) OVER () AS n, count(*) OVER (PARTITION BY relationship) AS in_group,
           count(*) OVER (PARTITION BY status) AS in_class,
           count(*) OVER (PARTITION BY relationship, status) AS in_both
    FROM people WHERE relationship IS NOT NULL AND status IS NOT NULL),
sums AS (
    SELECT count(*) AS n,
           sum(in_group - 1) / 2 AS group_pairs, sum(in_class - 1) / 2 AS class_pairs,
           sum(in_both - 1) / 2 AS shared_pairs, nullif(sum(sized.n - 1), 0) / 2 AS all_pairs,
           avg(ln(sized.n / in_group)) AS group_entropy,
           avg(ln(sized.n / in_class)) AS class_entropy,
           avg(ln(sized.n * in_both / (in_group * in_class))) AS information
    FROM sized),
expected AS (SELECT *, group_pairs * class_pairs / all_pairs AS by_chance FROM sums)
SELECT n,
       (shared_pairs - by_chance) / nullif((group_pairs + class_pairs) / 2 - by_chance, 0)
           AS adjusted_rand,
       information AS mutual_information, information / nullif(class_entropy, 0) AS homogeneity,
       information / nullif(group_entropy, 0) AS completeness,
       2 * homogeneity * completeness / nullif(homogeneity + completeness, 0) AS v_measure,
       shared_pairs / nullif(sqrt(group_pairs * class_pairs), 0) AS fowlkes_mallows
FROM expected
"""

NAMED_FEATURES = f"""
WITH {LABELLED_RECORDS},
cells AS (
    SELECT person_id, label, source, source || '=' || category AS feature, 1.0::DOUBLE AS x
    FROM (SELECT *, {_unpivot_sql(CATEGORICAL, "source", "category", "trim({}, ' ')")} FROM usable)
    UNION ALL
    SELECT person_id, label, source, source, x
    FROM (SELECT *, {_unpivot_sql(NUMERIC, "source", "x")} FROM usable)),
kept AS (
    SELECT source, feature, count(*) AS n FROM cells GROUP BY source, feature
    QUALIFY source = feature
         OR row_number() OVER (PARTITION BY source ORDER BY count(*), feature DESC) > 1),
slots AS (
    SELECT feature, count(*) OVER ()::INT AS n_slots,
           row_number() OVER (
               ORDER BY list_position({[*CATEGORICAL, *NUMERIC]}, source), n DESC, feature)::INT - 1
               AS slot
    FROM kept)
SELECT person_id, slot, feature, x AS feature_value, label, n_slots
FROM cells JOIN slots USING (feature) WHERE x <> 0
"""

FOLDS = f"""
WITH {LABELLED_RECORDS},
folded AS (
    SELECT *, ntile(5) OVER (ORDER BY person_id)::INT - 1 AS plain_fold,
           ntile(5) OVER (PARTITION BY label ORDER BY person_id)::INT - 1 AS stratified_fold
    FROM usable)
SELECT person_id, label, plain_fold, stratified_fold,
       (age - avg(age) OVER rest) / nullif(stddev_samp(age) OVER rest, 0) AS age_z,
       (hours_per_week - avg(hours_per_week) OVER rest)
           / nullif(stddev_samp(hours_per_week) OVER rest, 0) AS hours_z
FROM folded
WINDOW rest AS (ORDER BY stratified_fold
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP)
"""

SCORE_CURVES = f"""
WITH {LABELLED_RECORDS},
points AS (
    SELECT DISTINCT score_column, score, sum(label) OVER downwards AS tp,
           sum(1 - label) OVER downwards AS fp, sum(label) OVER whole AS positives,
           sum(1 - label) OVER whole AS negatives
    FROM (SELECT label, {_unpivot_sql(NUMERIC, "score_column", "score")} FROM usable)
    WINDOW whole AS (PARTITION BY score_column),
           downwards AS (PARTITION BY score_column ORDER BY score DESC)),
slices AS (
    SELECT score_column, score, 2 * tp / (tp + fp + positives) AS f1,
           (fp - lag(fp, 1, 0) OVER w) * (tp + lag(tp, 1, 0) OVER w) / 2 / positives / negatives
               AS roc,
           (tp - lag(tp, 1, 0) OVER w) / positives
               * (tp / (tp + fp) + lag(tp / (tp + fp), 1, tp / (tp + fp)) OVER w) / 2 AS pr
    FROM points WHERE positives > 0 AND negatives > 0
    WINDOW w AS (PARTITION BY score_column ORDER BY score DESC))
SELECT score_column, count(*) AS n_thresholds, sum(roc) AS roc_area, sum(pr) AS pr_area,
       first(score ORDER BY f1 DESC, score DESC) AS best_threshold, max(f1) AS best_f1
FROM slices GROUP BY score_column
"""

BASELINE_REPORT = f"""
WITH {LABELLED_RECORDS},
predicted AS (
    SELECT label, (avg(label) OVER (PARTITION BY education_num) > avg(label) OVER ())::INT AS guess
    FROM usable),
classes AS (
    SELECT positive::VARCHAR AS scope,
           count(*) FILTER (label = positive AND guess = positive) AS tp,
           count(*) FILTER (label <> positive AND guess = positive) AS fp,
           count(*) FILTER (label = positive AND guess <> positive) AS fn,
           count(*) FILTER (label <> positive AND guess <> positive) AS tn,
           tp + fn AS support, tp / greatest(tp + fp, 1) AS precision_score,
           tp / greatest(tp + fn, 1) AS recall_score,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score,
           fp / greatest(fp + tn, 1) AS false_positive_rate,
           (tp + tn) / greatest(count(label), 1) AS accuracy
    FROM range(2) sides(positive) LEFT JOIN predicted ON true GROUP BY positive)
SELECT * FROM classes
UNION ALL
SELECT 'macro', NULL, NULL, NULL, NULL, sum(support)::BIGINT,
       avg(COLUMNS('score|rate')), max(accuracy)
FROM classes
UNION ALL
SELECT 'weighted', NULL, NULL, NULL, NULL, sum(support)::BIGINT,
       sum(COLUMNS('score|rate') * support) / greatest(sum(support), 1), max(accuracy)
FROM classes
"""
