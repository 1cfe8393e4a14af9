"""DuckDB reference queries for the project jobs."""

VALID_PROJECTS = """
projects AS MATERIALIZED (
    SELECT record_id, doc FROM funded_projects
    WHERE CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' END)
"""

THEMES = f"""
{VALID_PROJECTS},
elements AS (
    SELECT record_id, doc ->> 'id' AS project_id, unnest(themes) AS theme,
           generate_subscripts(themes, 1)::INT - 1 AS pos
    FROM (SELECT *, json_extract(doc, '$.mjtheme_namecode[*]') AS themes FROM projects)),
themes AS (
    SELECT record_id, pos, project_id, theme ->> 'code' AS code,
           CASE WHEN trim(theme ->> 'name', ' ') <> '' THEN theme ->> 'name' END AS own_name
    FROM elements),
names AS (
    SELECT code, first(own_name ORDER BY record_id, pos) AS first_name
    FROM themes WHERE own_name IS NOT NULL GROUP BY code)
"""

PROJECT_TABLE = rf"""
WITH {VALID_PROJECTS}
SELECT doc ->> '/_id/$oid' AS oid, doc ->> 'id' AS project_id, doc ->> 'countryname' AS countryname,
       CASE WHEN json_type(doc, 'approvalfy') LIKE '%BIGINT' THEN (doc ->> 'approvalfy')::BIGINT END
           AS approvalfy,
       try_cast(regexp_extract(doc ->> 'boardapprovaldate', '^\d\d\d\d-\d\d-\d\d') AS DATE)
           AS approval_date,
       try_cast(regexp_extract(doc ->> 'closingdate', '^\d\d\d\d-\d\d-\d\d') AS DATE)
           AS closing_date,
       CASE WHEN json_type(doc, 'totalamt') LIKE '%BIGINT' THEN (doc ->> 'totalamt')::BIGINT END
           AS totalamt,
       doc ->> '$.sector1.Name' AS main_sector, doc ->> '$.project_abstract.cdata' AS abstract,
       coalesce(json_array_length(doc, 'mjtheme_namecode'), 0)::INT AS n_themes
FROM projects
"""

REPAIRED_THEMES = f"""
WITH {THEMES}
SELECT record_id, pos, project_id, code AS theme_code, coalesce(own_name, first_name) AS theme_name,
       own_name IS NULL AND first_name IS NOT NULL AS was_filled
FROM themes LEFT JOIN names USING (code)
"""

RANKINGS = f"""
WITH {THEMES},
entries AS (
    SELECT 'countries' AS board, doc ->> 'countryname' AS item, item AS item_name FROM projects
    UNION ALL SELECT 'themes', code, first_name FROM themes LEFT JOIN names USING (code))
SELECT board, row_number() OVER (PARTITION BY board ORDER BY count(*) DESC, item)::INT AS place,
       item, item_name, count(*) AS n
FROM entries WHERE item IS NOT NULL GROUP BY board, item, item_name QUALIFY place <= 10
"""

SECTOR_RECORDS = f"""
WITH {VALID_PROJECTS},
elements AS (
    SELECT record_id, doc, unnest(shares) AS share, generate_subscripts(shares, 1)::INT - 1 AS pos
    FROM (SELECT *, json_extract(doc, '$.majorsector_percent[*]') AS shares FROM projects))
SELECT record_id, pos, share ->> 'Name' AS sector,
       CASE WHEN json_type(share, 'Percent') LIKE '%BIGINT' THEN (share ->> 'Percent')::BIGINT END
           AS share_percent,
       doc ->> 'id' AS project_id, doc ->> 'countryname' AS countryname,
       CASE WHEN json_type(doc, 'totalamt') LIKE '%BIGINT' THEN (doc ->> 'totalamt')::BIGINT END
           AS totalamt,
       doc ->> '$.sector1.Name' AS main_sector
FROM elements
"""
