-- Names that appeared in a root after its first listing and were never reported as new.
WITH e AS (SELECT DISTINCT job_id, phase, scenario, root, listed_at, name FROM output_listing),
ord AS (SELECT *, row_number() OVER (PARTITION BY root, name ORDER BY listed_at, job_id, CASE phase WHEN 'before' THEN 0 WHEN 'after' THEN 1 ELSE 2 END) AS rn FROM e),
first_listing AS (
  SELECT root, arg_min(job_id, (listed_at, job_id, CASE phase WHEN 'before' THEN 0 WHEN 'after' THEN 1 ELSE 2 END)) AS job_id,
    arg_min(phase, (listed_at, job_id, CASE phase WHEN 'before' THEN 0 WHEN 'after' THEN 1 ELSE 2 END)) AS phase
  FROM e GROUP BY root
),
new AS (
  SELECT DISTINCT a.root, a.name FROM e a
  WHERE a.phase = 'after'
    AND NOT EXISTS (SELECT 1 FROM e b WHERE b.phase = 'before' AND b.job_id = a.job_id AND b.name = a.name)
    AND NOT ends_with(a.name, 'logs')
)
SELECT o.root, o.name, o.listed_at AS first_seen_at, o.job_id AS first_seen_job
FROM ord o JOIN first_listing f ON f.root = o.root
WHERE o.rn = 1
  AND NOT EXISTS (SELECT 1 FROM e x WHERE x.root = o.root AND x.job_id = f.job_id AND x.phase = f.phase AND x.name = o.name)
  AND NOT ends_with(o.name, 'logs')
  AND NOT EXISTS (SELECT 1 FROM new n WHERE n.root = o.root AND n.name = o.name)
