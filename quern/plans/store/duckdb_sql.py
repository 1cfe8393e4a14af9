"""DuckDB reference queries for the store jobs that have a closed-form result."""

MEASURES = """
measures AS MATERIALIZED (
    SELECT * FROM (
        SELECT *,
               unnest(['sales_amount', 'quantity', 'discount', 'profit', 'log_sales']) AS measure,
               unnest([sales_amount, quantity, discount, profit,
                       CASE WHEN sales_amount > 0 THEN ln(sales_amount) END]) AS v
        FROM store_orders)
    WHERE isfinite(v)),
money AS (SELECT * FROM measures WHERE measure IN ('sales_amount', 'profit'))
"""

COLUMN_PROFILE = f"""
WITH {MEASURES}
SELECT measure AS column_name, count(v) AS n_present,
       (SELECT count(*) FROM store_orders) - count(v) AS n_missing, count(DISTINCT v) AS n_distinct,
       avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value, quantile_cont(v, 0.25) AS q1,
       median(v) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM (SELECT unnest(['sales_amount', 'quantity', 'discount', 'profit']) AS measure)
LEFT JOIN measures USING (measure) GROUP BY measure
"""

CORRELATIONS = f"""
WITH {MEASURES},
names AS (SELECT unnest(['sales_amount', 'quantity', 'discount', 'profit']) AS name),
paired AS (
    SELECT a.measure AS column_a, b.measure AS column_b, a.v AS x, b.v AS y
    FROM measures a JOIN measures b USING (row_id))
SELECT column_a, column_b, count(x) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (SELECT name AS column_a, unnest(list(name) OVER ()) AS column_b FROM names)
LEFT JOIN paired USING (column_a, column_b) GROUP BY column_a, column_b
"""

HISTOGRAMS = f"""
WITH {MEASURES},
ranges AS (SELECT measure, min(v) AS low, max(v) AS high FROM measures GROUP BY measure),
binned AS (
    SELECT measure, v,
           if(low = high, 0, least(9, floor(round(10 * (v - low) / (high - low), 9))))::INT AS bin
    FROM measures JOIN ranges USING (measure))
SELECT measure, bin, low + (high - low) * bin / 10 AS bin_low,
       low + (high - low) * (bin + 1) / 10 AS bin_high, count(v) AS n
FROM (SELECT *, unnest(range(10))::INT AS bin FROM ranges) LEFT JOIN binned USING (measure, bin)
GROUP BY ALL
"""

DENSITY_CURVES = f"""
WITH {MEASURES},
grid AS (
    SELECT *, low + (high - low) * point / 99 AS x
    FROM (SELECT measure, min(v) AS low, max(v) AS high, avg(v) AS mean, stddev_pop(v) AS sigma,
                 stddev_samp(v) * pow(count(*), -0.2) AS width, unnest(range(100))::INT AS point
          FROM money GROUP BY measure HAVING low < high)),
curves AS (
    SELECT measure, point, x,
           avg(exp(-pow((x - v) / width, 2) / 2) / width) / sqrt(2 * pi()) AS kernel,
           max(exp(-pow((x - mean) / sigma, 2) / 2) / sigma) / sqrt(2 * pi()) AS normal
    FROM grid JOIN money USING (measure) GROUP BY measure, point, x)
SELECT measure, point, x, if(kernel < 1e-15, 0, kernel) AS kernel_density,
       if(normal < 1e-15, 0, normal) AS normal_density
FROM curves
"""

DAILY_MEANS = f"""
WITH {MEASURES}
SELECT measure, order_date, count(*) AS n, avg(v) AS mean,
       mean - 1.96 * stddev_samp(v) / sqrt(n) AS band_low,
       mean + 1.96 * stddev_samp(v) / sqrt(n) AS band_high
FROM money WHERE order_date IS NOT NULL GROUP BY measure, order_date
"""

TREND_LINES = """
SELECT sub_category, count(*) AS n,
       CASE WHEN min(discount) < max(discount) THEN regr_slope(profit, discount) END AS slope,
       CASE WHEN slope IS NOT NULL THEN regr_intercept(profit, discount) END AS intercept,
       CASE WHEN slope IS NOT NULL AND min(profit) < max(profit) THEN regr_r2(profit, discount) END
           AS r2
FROM store_orders WHERE sub_category IS NOT NULL AND isfinite(profit) AND isfinite(discount)
GROUP BY sub_category
"""

SIGMA_OUTLIERS = f"""
WITH {MEASURES},
limits AS (
    SELECT measure, avg(v) + 3 * if(measure = 'profit', stddev_pop(v), stddev_samp(v)) AS high,
           CASE WHEN measure = 'profit' THEN avg(v) - 3 * stddev_pop(v) END AS low
    FROM money GROUP BY measure HAVING min(v) < max(v))
SELECT measure, row_id, v AS measure_value, if(v > high, high, low) AS limit_value,
       city, category, sub_category, product_name, quantity,
       row_number() OVER (PARTITION BY measure ORDER BY v DESC, row_id) <= 10 AS in_top_ten,
       row_number() OVER (PARTITION BY measure ORDER BY v, row_id) <= 10 AS in_bottom_ten
FROM money JOIN limits USING (measure) WHERE v > high OR v < low
"""

RECONSTRUCTION_OUTLIERS = """
WITH scaled AS (
    SELECT row_id,
           coalesce((discount - min(discount) OVER ())
                    / nullif(max(discount) OVER () - min(discount) OVER (), 0), 0) AS x,
           coalesce((profit - min(profit) OVER ())
                    / nullif(max(profit) OVER () - min(profit) OVER (), 0), 0) AS y
    FROM store_orders WHERE isfinite(discount) AND isfinite(profit)),
turned AS (
    SELECT *, x - avg(x) OVER () AS dx, y - avg(y) OVER () AS dy,
           atan2(2 * covar_pop(x, y) OVER (), var_pop(x) OVER () - var_pop(y) OVER ()) / 2 AS angle
    FROM scaled),
scored AS (SELECT *, abs(dy * cos(angle) - dx * sin(angle)) AS score FROM turned)
SELECT row_id, x AS discount_scaled, y AS profit_scaled, score,
       score > quantile_cont(score, 0.99) OVER () AS is_outlier
FROM scored
"""
