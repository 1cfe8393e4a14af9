"""DuckDB reference queries for the segmentation jobs that have a unique correct result."""

MATRIX = """
means AS (
    SELECT memid, facid, avg(slots) AS mean, 1 AS booked
    FROM (SELECT DISTINCT * FROM club_bookings) JOIN club_facilities USING (facid)
    WHERE memid <> 0 GROUP BY memid, facid),
matrix AS MATERIALIZED (
    SELECT memid, list(coalesce(booked, 0) ORDER BY facid) AS used,
           list(coalesce(mean, 0) ORDER BY facid) AS mean_slots
    FROM (SELECT memid, unnest((SELECT list(facid) FROM club_facilities)) AS facid
          FROM (SELECT DISTINCT memid FROM means))
    LEFT JOIN means USING (memid, facid) GROUP BY memid)
"""

USAGE_MATRIX = f"WITH {MATRIX} SELECT * FROM matrix"

DENSITY_CLUSTERS = f"""
WITH RECURSIVE {MATRIX},
members AS (SELECT unnest([0.5, 1.0]::DOUBLE[]) AS radius, memid, used::DOUBLE[] AS v FROM matrix),
near AS MATERIALIZED (
    SELECT a.radius, a.memid, b.memid AS other
    FROM members a JOIN members b ON a.radius = b.radius AND list_distance(a.v, b.v) <= a.radius),
cores AS MATERIALIZED (SELECT radius, memid FROM near GROUP BY ALL HAVING count(*) >= 3),
reached(radius, memid, origin) AS (
    SELECT radius, memid, memid FROM cores
    UNION
    SELECT radius, other, origin
    FROM reached JOIN cores USING (radius, memid) JOIN near USING (radius, memid)),
smallest AS (SELECT radius, memid, min(origin) AS origin FROM reached GROUP BY ALL)
SELECT radius, memid,
       if(cores.memid IS NOT NULL, 'core', if(origin IS NULL, 'noise', 'border')) AS kind,
       coalesce(origin, -1) AS cluster_id
FROM members LEFT JOIN cores USING (radius, memid) LEFT JOIN smallest USING (radius, memid)
"""

SILHOUETTES = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64
      AND len(list_filter(embedding, lambda x: isfinite(x))) = 64),
means AS (
    SELECT a.vec_id, a.label, b.label AS other, avg(list_distance(a.v, b.v)) AS distance
    FROM vectors a JOIN vectors b ON a.vec_id <> b.vec_id GROUP BY ALL),
sides AS (
    SELECT vec_id, label, min(distance) FILTER (other = label) AS own_distance,
           min(distance) FILTER (other <> label) AS other_distance
    FROM means GROUP BY vec_id, label),
scored AS (
    SELECT *, coalesce((other_distance - own_distance)
                       / nullif(greatest(own_distance, other_distance), 0), 0) AS silhouette
    FROM sides WHERE other_distance IS NOT NULL)
SELECT *, avg(silhouette) OVER (PARTITION BY label) AS cluster_silhouette,
       avg(silhouette) OVER () AS overall_silhouette
FROM scored
"""
