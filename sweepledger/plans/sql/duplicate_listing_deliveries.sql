-- Per listing: rows, distinct names, most copies of one name, conflicting copies.
WITH per_name AS (
  SELECT job_id, phase, name, count(*) AS copies,
    count(DISTINCT (scenario, listed_at, root, entry_type, size_bytes, modified_at)) > 1 AS conflict
  FROM output_listing GROUP BY job_id, phase, name
)
SELECT job_id, phase, sum(copies) AS rows, count(*) AS distinct_names, max(copies) AS deliveries, bool_or(conflict) AS conflicting
FROM per_name GROUP BY job_id, phase
