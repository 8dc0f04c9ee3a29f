-- Pairs of runs on one root whose before-to-after windows overlap, ends included.
WITH w AS (
  SELECT job_id, root,
    max(listed_at) FILTER (WHERE phase = 'before') AS s,
    max(listed_at) FILTER (WHERE phase = 'after') AS e
  FROM output_listing GROUP BY job_id, root
)
SELECT a.root, a.job_id AS job_a, b.job_id AS job_b, greatest(a.s, b.s) AS overlap_start, least(a.e, b.e) AS overlap_end
FROM w a JOIN w b ON a.root = b.root AND a.job_id < b.job_id
WHERE a.s IS NOT NULL AND a.e IS NOT NULL AND b.s IS NOT NULL AND b.e IS NOT NULL
  AND greatest(a.s, b.s) <= least(a.e, b.e)
