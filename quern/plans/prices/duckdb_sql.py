"""DuckDB reference queries for the price jobs that do not require model fitting."""

BARS = r"""
payloads AS MATERIALIZED (
    SELECT fetch_id, fetched_at, body FROM web_responses
    WHERE http_status = 200 AND content_type = 'application/json' AND json_valid(body)),
listed AS (
    SELECT fetch_id, fetched_at, ticker, header, generate_subscripts(data, 1) AS pos,
           list_transform(unnest(data) ->> '$[*]',
                          lambda cell: regexp_extract(cell, '^[-+.0-9eE]+$')) AS cells
    FROM (SELECT *, body ->> '$.dataset.dataset_code' AS ticker,
                 body ->> '$.dataset.column_names[*]' AS header,
                 json_extract(body, '$.dataset.data[*]') AS data
          FROM payloads)),
bars AS (
    SELECT ticker,
           try_cast(regexp_extract(cells[list_position(header, 'Date')], '^\d{4}-\d\d-\d\d$')
                    AS DATE) AS trade_date,
           try_cast(cells[list_position(header, 'Open')] AS DOUBLE) AS open_price,
           try_cast(cells[list_position(header, 'High')] AS DOUBLE) AS high_price,
           try_cast(cells[list_position(header, 'Low')] AS DOUBLE) AS low_price,
           try_cast(cells[list_position(header, 'Close')] AS DOUBLE) AS close_price,
           try_cast(cells[list_position(header, 'Traded Volume')] AS DOUBLE) AS volume,
           fetch_id
    FROM listed WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) = 1)
"""

SERIES = """
series AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS step,
           step > count(*) OVER (PARTITION BY ticker) * 4 // 5 AS is_test,
           open_price - lag(open_price) OVER (PARTITION BY ticker ORDER BY trade_date)
               AS open_change
    FROM (SELECT DISTINCT * FROM daily_prices
          WHERE isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price)
            AND isfinite(close_price) AND volume IS NOT NULL))
"""

DAILY_BARS = f"WITH {BARS} SELECT * FROM bars"

YEAR_SUMMARY = f"""
WITH {BARS}
SELECT ticker, count(*) AS n_days, min(open_price) AS min_open, max(open_price) AS max_open,
       max(high_price) AS max_high, min(low_price) AS min_low,
       max(high_price - low_price) AS max_day_range,
       max(close_price) - min(close_price) AS close_spread,
       max(abs(close_price - last_close)) AS max_close_change,
       avg(volume) AS mean_volume, median(volume) AS median_volume
FROM (SELECT *, lag(close_price IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date)
                    AS last_close
      FROM bars WHERE year(trade_date) = 2017)
GROUP BY ticker
"""

ROLLING_FEATURES = f"""
WITH {SERIES}
SELECT ticker, trade_date, open_price, lag(open_price, 1) OVER so_far AS lag1,
       lag(open_price, 5) OVER so_far AS lag5, open_change,
       sum(open_price) OVER so_far AS cum_open, sum(close_price) OVER so_far AS cum_close,
       CASE WHEN step >= 7 THEN avg(open_price) OVER last_seven END AS mean7,
       CASE WHEN step >= 7 THEN stddev_samp(open_price) OVER last_seven END AS std7,
       CASE WHEN step >= 8 THEN round(avg(open_change) OVER last_seven, 8) END AS change_mean7,
       CASE WHEN step >= 8 THEN stddev_samp(open_change) OVER last_seven END AS change_std7
FROM series
WINDOW so_far AS (PARTITION BY ticker ORDER BY trade_date),
       last_seven AS (PARTITION BY ticker ORDER BY trade_date ROWS 6 PRECEDING)
"""

TRAINING_WINDOWS = f"""
WITH {SERIES},
bounds AS (
    SELECT ticker, min(open_price) AS low, max(open_price) AS high
    FROM series WHERE NOT is_test GROUP BY ticker),
scaled AS (
    SELECT *, (open_price - low) / if(high = low, 1, high - low) AS target
    FROM series JOIN bounds USING (ticker))
SELECT ticker, trade_date, is_test,
       list(target) OVER (PARTITION BY ticker ORDER BY trade_date
                          ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS inputs,
       target
FROM scaled QUALIFY step > 60
"""
