-- Stored manifests compared line by line with the ones the listings produce now.
WITH e AS (SELECT DISTINCT job_id, phase, scenario, root, listed_at, name FROM output_listing),
new AS (
  SELECT DISTINCT a.job_id, a.scenario, a.root, a.name FROM e a
  WHERE a.phase = 'after'
    AND NOT EXISTS (SELECT 1 FROM e b WHERE b.phase = 'before' AND b.job_id = a.job_id AND b.name = a.name)
    AND NOT ends_with(a.name, 'logs')
),
runs AS (SELECT DISTINCT scenario, job_id, listed_at FROM e WHERE phase = 'after'),
latest AS (SELECT scenario, arg_max(job_id, (listed_at, job_id)) AS job_id FROM runs GROUP BY scenario),
new_lines AS (SELECT n.scenario, n.root || '/' || n.name AS path FROM new n JOIN latest l ON l.job_id = n.job_id AND l.scenario = n.scenario),
old_lines AS (SELECT scenario, path FROM published_manifests WHERE path IS NOT NULL),
scen AS (SELECT DISTINCT scenario FROM published_manifests UNION SELECT scenario FROM latest)
SELECT s.scenario,
  (SELECT count(*) FROM old_lines o WHERE o.scenario = s.scenario) AS old_lines,
  CASE WHEN s.scenario IN (SELECT scenario FROM latest) THEN (SELECT count(*) FROM new_lines n WHERE n.scenario = s.scenario) END AS new_lines,
  CASE WHEN s.scenario IN (SELECT scenario FROM latest) THEN (SELECT count(*) FROM new_lines n WHERE n.scenario = s.scenario
    AND n.path NOT IN (SELECT path FROM old_lines o WHERE o.scenario = s.scenario)) ELSE 0 END AS added,
  CASE WHEN s.scenario IN (SELECT scenario FROM latest) THEN (SELECT count(*) FROM old_lines o WHERE o.scenario = s.scenario
    AND o.path NOT IN (SELECT path FROM new_lines n WHERE n.scenario = s.scenario)) ELSE 0 END AS removed,
  CASE
    WHEN s.scenario NOT IN (SELECT scenario FROM published_manifests) THEN 'new'
    WHEN s.scenario NOT IN (SELECT scenario FROM latest) THEN 'kept'
    WHEN (SELECT count(*) FROM new_lines n WHERE n.scenario = s.scenario AND n.path NOT IN (SELECT path FROM old_lines o WHERE o.scenario = s.scenario)) = 0
     AND (SELECT count(*) FROM old_lines o WHERE o.scenario = s.scenario AND o.path NOT IN (SELECT path FROM new_lines n WHERE n.scenario = s.scenario)) = 0 THEN 'same'
    ELSE 'changed'
  END AS state
FROM scen s
