-- The ten roots that have held the most distinct names.
WITH n AS (SELECT root, count(DISTINCT name) AS distinct_names, count(DISTINCT (job_id, phase)) AS listings FROM output_listing GROUP BY root)
SELECT CAST(row_number() OVER (ORDER BY distinct_names DESC, root) AS BIGINT) AS rank, root, distinct_names, listings
FROM n ORDER BY distinct_names DESC, root LIMIT 10
