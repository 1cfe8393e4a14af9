"""DuckDB reference queries for the access log jobs."""

PARSED_CTES = r"""
pieces AS (
    SELECT *,
           CASE WHEN contains(line, '"') THEN string_split(line, '"')[-1] END AS tail,
           list_filter(string_split(array_to_string(string_split(line, '"')[2:-2], '"'), ' '),
                       lambda word: word <> '') AS words,
           regexp_extract(line, '\[(\d\d/[A-Za-z]{3}/\d{4}(:\d\d){3} [+-]\d{4})\]', 1) AS stamp
    FROM access_log),
timed AS (SELECT *, try_strptime(stamp[:20], '%d/%b/%Y:%H:%M:%S') AS moment FROM pieces),
parsed AS (
    SELECT line_id, file_name, line, stamp,
           nullif(split_part(line, ' ', 1), '') AS host,
           CASE WHEN strftime(moment, '%d/%b/%Y:%H:%M:%S') = stamp[:20] THEN moment END
               AS request_time,
           CASE WHEN len(words) IN (2, 3) THEN words[1] END AS method,
           CASE WHEN len(words) IN (2, 3) THEN words[2] END AS endpoint,
           CASE WHEN len(words) = 3 THEN words[3] END AS protocol,
           CASE WHEN regexp_matches(tail, '^ \d{3}( |$)') THEN tail[2:4]::INT END AS status,
           CASE WHEN regexp_full_match(tail, ' \d{3} \d{1,18}') THEN tail[6:]::BIGINT END
               AS content_size
    FROM timed),
requests AS (
    SELECT * REPLACE (coalesce(content_size, 0) AS content_size)
    FROM parsed WHERE status IS NOT NULL)
"""
FIELDS = "host, request_time, method, endpoint, protocol, status, content_size"

CLEAN_REQUESTS = f"WITH {PARSED_CTES} SELECT {FIELDS} FROM requests"

REJECTED_LINES = f"""
WITH {PARSED_CTES}
SELECT line_id, file_name, line, if(status IS NULL, 'no_status', 'no_size') AS reason
FROM parsed WHERE content_size IS NULL
"""

NULL_AUDIT = f"""
WITH {PARSED_CTES},
flags AS (
    SELECT stage, list_transform([{FIELDS.replace(",", "::VARCHAR,")}::VARCHAR],
                                 lambda cell: cell IS NULL) AS nulls
    FROM (SELECT 'parsed' AS stage, * FROM parsed UNION ALL SELECT 'cleaned', * FROM requests)),
layout AS (
    SELECT stage, unnest(string_split('{FIELDS}, any', ', ')) AS field, unnest(range(1, 9)) AS slot
    FROM (VALUES ('parsed'), ('cleaned')) stages(stage))
SELECT stage, field, count(nulls) AS n_rows,
       count(*) FILTER (coalesce(nulls[slot], list_bool_or(nulls))) AS n_null
FROM layout LEFT JOIN flags USING (stage) GROUP BY ALL
"""

TRAFFIC_SUMMARY = f"""
WITH {PARSED_CTES}
SELECT status_group, count(*) AS requests, ln(count(*)) AS log_requests,
       min(content_size) AS min_size, max(content_size) AS max_size,
       avg(content_size) AS mean_size, stddev_samp(content_size) AS std_size
FROM (SELECT unnest([status::VARCHAR, 'all']) AS status_group, content_size FROM requests)
GROUP BY ALL
"""

TOP_HOSTS_AND_ENDPOINTS = f"""
WITH {PARSED_CTES},
entries AS (
    SELECT 'hosts' AS board, host AS item, 10 AS places FROM requests
    UNION ALL SELECT 'endpoints', endpoint, 20 FROM requests
    UNION ALL SELECT 'error_endpoints', endpoint, 10 FROM requests WHERE status <> 200
    UNION ALL SELECT 'not_found_endpoints', endpoint, 20 FROM requests WHERE status = 404
    UNION ALL SELECT 'not_found_hosts', host, 20 FROM requests WHERE status = 404)
SELECT board, row_number() OVER (PARTITION BY board ORDER BY count(*) DESC, item)::INT AS place,
       item, count(*) AS requests
FROM entries WHERE item IS NOT NULL GROUP BY board, item, places QUALIFY place <= places
"""

DAILY_HOSTS = f"""
WITH {PARSED_CTES}
SELECT request_time::DATE AS log_date, count(DISTINCT host) AS hosts, count(*) AS requests
FROM requests WHERE request_time IS NOT NULL GROUP BY ALL
"""

NOT_FOUND_TIMELINE = f"""
WITH {PARSED_CTES},
buckets AS (
    SELECT unnest(['total', 'day', 'hour']) AS grain,
           unnest(['all', strftime(request_time, '%Y-%m-%d'), strftime(request_time, '%H')])
               AS bucket
    FROM requests WHERE status = 404)
SELECT grain, bucket, count(*) AS not_found,
       grain = 'day' AND row_number() OVER (PARTITION BY grain ORDER BY count(*) DESC, bucket) <= 3
           AS is_worst
FROM buckets WHERE bucket IS NOT NULL GROUP BY grain, bucket
"""
