-- The stored manifests with every freshly published label replaced whole.
WITH e AS (SELECT DISTINCT job_id, phase, scenario, root, listed_at, name FROM output_listing),
new AS (
  SELECT DISTINCT a.job_id, a.scenario, a.root, a.name FROM e a
  WHERE a.phase = 'after'
    AND NOT EXISTS (SELECT 1 FROM e b WHERE b.phase = 'before' AND b.job_id = a.job_id AND b.name = a.name)
    AND NOT ends_with(a.name, 'logs')
),
runs AS (SELECT DISTINCT scenario, job_id, listed_at FROM e WHERE phase = 'after'),
latest AS (SELECT scenario, arg_max(job_id, (listed_at, job_id)) AS job_id, max(listed_at) AS listed_at FROM runs GROUP BY scenario),
fresh AS (
  SELECT l.scenario, CASE WHEN n.name IS NOT NULL THEN row_number() OVER (PARTITION BY l.scenario ORDER BY n.name) END AS line_no,
    n.root || '/' || n.name AS path, l.listed_at AS published_at
  FROM latest l LEFT JOIN new n ON n.job_id = l.job_id AND n.scenario = l.scenario
)
SELECT scenario, line_no, path, published_at FROM published_manifests WHERE scenario NOT IN (SELECT scenario FROM latest)
UNION ALL
SELECT scenario, line_no, path, published_at FROM fresh
