-- Entries that two or more runs reported as their own new output.
WITH e AS (SELECT DISTINCT job_id, phase, scenario, root, name FROM output_listing),
new AS (
  SELECT DISTINCT a.job_id, a.scenario, a.root, a.name FROM e a
  WHERE a.phase = 'after'
    AND NOT EXISTS (SELECT 1 FROM e b WHERE b.phase = 'before' AND b.job_id = a.job_id AND b.name = a.name)
    AND NOT ends_with(a.name, 'logs')
)
SELECT root, name, count(DISTINCT job_id) AS claims, list(DISTINCT job_id ORDER BY job_id) AS jobs, count(DISTINCT scenario) AS scenarios
FROM new GROUP BY root, name HAVING count(DISTINCT job_id) >= 2
