-- Each non-null label's current settings as raw text, its versions and whether the latest instant conflicts.
WITH versions AS (
  SELECT scenario, first_year, last_year, population, starting_seed, runs_per_batch, batches, model_path, max(submitted_at) AS last_at FROM scenario_requests GROUP BY ALL
),
marked AS (
  SELECT *, max(last_at) OVER (PARTITION BY scenario) AS latest_at, count(*) OVER (PARTITION BY scenario) AS versions FROM versions
),
at_latest AS (
  SELECT *, count(*) OVER (PARTITION BY scenario) AS n_at FROM marked WHERE last_at = latest_at
)
SELECT scenario,
  CASE WHEN n_at = 1 THEN first_year END AS first_year, CASE WHEN n_at = 1 THEN last_year END AS last_year, CASE WHEN n_at = 1 THEN population END AS population, CASE WHEN n_at = 1 THEN starting_seed END AS starting_seed, CASE WHEN n_at = 1 THEN runs_per_batch END AS runs_per_batch, CASE WHEN n_at = 1 THEN batches END AS batches, CASE WHEN n_at = 1 THEN model_path END AS model_path,
  latest_at AS submitted_at, versions, n_at > 1 AS conflict
FROM (SELECT *, row_number() OVER (PARTITION BY scenario) AS rn FROM at_latest)
WHERE rn = 1 AND scenario IS NOT NULL
