"""DuckDB reference query for the page archive."""

ARCHIVED_PAGES = """
SELECT url, fetch_id,
       'quotes-' || coalesce(string_split(url, '/')[-2], '') || '.html' AS archive_name,
       strlen(body) AS n_bytes, body
FROM web_responses WHERE http_status = 200 AND content_type = 'text/html' AND body IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""
