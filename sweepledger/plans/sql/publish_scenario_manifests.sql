-- Per label, the manifest of its latest finished run's new outputs.
WITH e AS (SELECT DISTINCT job_id, phase, scenario, root, listed_at, name FROM output_listing),
new AS (
  SELECT DISTINCT a.job_id, a.scenario, a.root, a.name FROM e a
  WHERE a.phase = 'after'
    AND NOT EXISTS (SELECT 1 FROM e b WHERE b.phase = 'before' AND b.job_id = a.job_id AND b.name = a.name)
    AND NOT ends_with(a.name, 'logs')
),
runs AS (SELECT DISTINCT scenario, job_id, listed_at FROM e WHERE phase = 'after'),
latest AS (SELECT scenario, arg_max(job_id, (listed_at, job_id)) AS job_id FROM runs GROUP BY scenario)
SELECT l.scenario, l.job_id,
  coalesce(string_agg(n.root || '/' || n.name || chr(10), '' ORDER BY n.name), '') AS manifest,
  count(n.name) AS line_count
FROM latest l LEFT JOIN new n ON n.job_id = l.job_id AND n.scenario = l.scenario
GROUP BY l.scenario, l.job_id
