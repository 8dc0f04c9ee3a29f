-- For consecutive listings of a root, the names the later listing adds.
WITH e AS (SELECT DISTINCT job_id, phase, root, listed_at, name FROM output_listing),
l AS (SELECT DISTINCT job_id, phase, root, listed_at FROM e),
s AS (
  SELECT *, lag(job_id) OVER w AS prev_job, lag(phase) OVER w AS prev_phase, lag(listed_at) OVER w AS previous_listed_at
  FROM l
  WINDOW w AS (PARTITION BY root ORDER BY listed_at, job_id, CASE phase WHEN 'before' THEN 0 WHEN 'after' THEN 1 ELSE 2 END)
)
SELECT s.root, s.job_id, s.phase, s.listed_at, s.previous_listed_at, e.name
FROM s JOIN e ON e.job_id = s.job_id AND e.phase = s.phase
WHERE s.prev_job IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM e p WHERE p.job_id = s.prev_job AND p.phase = s.prev_phase AND p.name = e.name)
