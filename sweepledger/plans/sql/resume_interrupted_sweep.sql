-- Remaining batches of each planned label whose latest run did not finish.
WITH versions AS (
  SELECT scenario, first_year, last_year, population, starting_seed, runs_per_batch, batches, model_path, max(submitted_at) AS last_at FROM scenario_requests GROUP BY ALL
),
marked AS (
  SELECT *, max(last_at) OVER (PARTITION BY scenario) AS latest_at FROM versions
),
at_latest AS (
  SELECT *, count(*) OVER (PARTITION BY scenario) AS n_at FROM marked WHERE last_at = latest_at
),
chosen AS (
  SELECT scenario, first_year, last_year, population, starting_seed, runs_per_batch, batches, model_path, latest_at AS submitted_at FROM at_latest WHERE n_at = 1
),
base AS (
  SELECT row_number() OVER () AS rid, * FROM chosen
),
cells AS (
    SELECT rid, 'first_year' AS field, first_year AS text FROM base UNION ALL
    SELECT rid, 'last_year' AS field, last_year AS text FROM base UNION ALL
    SELECT rid, 'population' AS field, population AS text FROM base UNION ALL
    SELECT rid, 'starting_seed' AS field, starting_seed AS text FROM base UNION ALL
    SELECT rid, 'runs_per_batch' AS field, runs_per_batch AS text FROM base UNION ALL
    SELECT rid, 'batches' AS field, batches AS text FROM base
),
parsed AS (
  SELECT rid, field,
    CASE WHEN regexp_full_match(text, '[ \t\n\v\f\r]*[+-]?([0-9]+(_[0-9]+)*(\.([0-9]+(_[0-9]+)*)?)?|\.[0-9]+(_[0-9]+)*)([eE][+-]?[0-9]+(_[0-9]+)*)?[ \t\n\v\f\r]*')
          AND abs(TRY_CAST(translate(text, ' _' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13), '') AS DOUBLE)) < 9223372036854775808.0
         THEN CAST(trunc(TRY_CAST(translate(text, ' _' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13), '') AS DOUBLE)) AS BIGINT)
    END AS value
  FROM cells
),
wide AS (
  SELECT rid,
    max(value) FILTER (WHERE field = 'first_year') AS v_first_year,
    max(value) FILTER (WHERE field = 'last_year') AS v_last_year,
    max(value) FILTER (WHERE field = 'population') AS v_population,
    max(value) FILTER (WHERE field = 'starting_seed') AS v_starting_seed,
    max(value) FILTER (WHERE field = 'runs_per_batch') AS v_runs_per_batch,
    max(value) FILTER (WHERE field = 'batches') AS v_batches
  FROM parsed GROUP BY rid
),
checked AS (
  SELECT b.*, w.v_first_year, w.v_last_year, w.v_population, w.v_starting_seed, w.v_runs_per_batch, w.v_batches,
    CASE
      WHEN b.scenario IS NULL OR b.scenario = '' THEN 'missing:scenario'
      WHEN b.first_year IS NULL OR b.first_year = '' THEN 'missing:first_year'
      WHEN w.v_first_year IS NULL THEN 'invalid:first_year'
      WHEN b.last_year IS NULL OR b.last_year = '' THEN 'missing:last_year'
      WHEN w.v_last_year IS NULL THEN 'invalid:last_year'
      WHEN b.population IS NULL OR b.population = '' THEN 'missing:population'
      WHEN w.v_population IS NULL THEN 'invalid:population'
      WHEN b.starting_seed IS NULL OR b.starting_seed = '' THEN 'missing:starting_seed'
      WHEN w.v_starting_seed IS NULL THEN 'invalid:starting_seed'
      WHEN b.runs_per_batch IS NULL OR b.runs_per_batch = '' THEN 'missing:runs_per_batch'
      WHEN w.v_runs_per_batch IS NULL THEN 'invalid:runs_per_batch'
      WHEN b.batches IS NULL OR b.batches = '' THEN 'missing:batches'
      WHEN w.v_batches IS NULL THEN 'invalid:batches'
      WHEN b.model_path IS NULL OR b.model_path = '' THEN 'missing:model_path'
    END AS fail
  FROM base b JOIN wide w USING (rid)
),
usable AS (
  SELECT scenario, v_first_year AS first_year, v_last_year AS last_year, v_population AS population, v_starting_seed AS starting_seed, v_runs_per_batch AS runs_per_batch, v_batches AS batches, model_path FROM checked WHERE fail IS NULL AND NOT (v_batches > 0 AND (CAST(v_starting_seed AS HUGEINT) + (CAST(v_batches AS HUGEINT) - 1) * CAST(v_runs_per_batch AS HUGEINT)
      NOT BETWEEN -9223372036854775808 AND 9223372036854775807))
),
plan AS (
  SELECT scenario, b AS batch, starting_seed + (b - 1) * runs_per_batch AS batch_seed,
    population, runs_per_batch, first_year, last_year, model_path
  FROM usable, LATERAL (SELECT unnest(range(1, batches + 1)) AS b) t
  WHERE batches > 0
),
l AS (SELECT DISTINCT job_id, log_file, line_no, line FROM launcher_log),
j AS (
  SELECT job_id,
    arg_min(regexp_extract(line, '^##------ (.*) ------## - Started scenario (.*)$', 2), (log_file, line_no))
      FILTER (WHERE regexp_matches(line, '^##------ (.*) ------## - Started scenario (.*)$')) AS scenario,
    arg_min(try_strptime(regexp_extract(regexp_extract(line, '^##------ (.*) ------## - Started scenario (.*)$', 1), '^\s*[A-Za-z]{3}\s+(.*)$', 1), '%b %d %H:%M:%S %Y'), (log_file, line_no))
      FILTER (WHERE regexp_matches(line, '^##------ (.*) ------## - Started scenario (.*)$')) AS started_at,
    max(TRY_CAST(regexp_extract(line, '^Running simulation, batch (\d+) of (\d+)\s*$', 1) AS BIGINT)) AS last_batch,
    bool_or(regexp_matches(line, '^##------ (.*) ------## - Finished scenario (.*)$')) AS fin,
    bool_or(ends_with(log_file, '.err') AND (starts_with(line, 'Missing required environment variable:') OR starts_with(line, 'ValueError:')
            OR starts_with(line, 'MODEL_PATH is not a directory:'))) AS ce,
    bool_or(contains(line, 'DUE TO TIME LIMIT')) AS tl,
    bool_or(contains(line, 'non-zero exit status')) AS nz
  FROM l GROUP BY job_id
),
r AS (
  SELECT job_id, scenario, started_at, last_batch,
    CASE WHEN fin THEN 'finished' WHEN ce THEN 'config_error' WHEN tl THEN 'timed_out' WHEN nz THEN 'failed' ELSE 'unknown' END AS status
  FROM j
),
latest_run AS (
  SELECT scenario, arg_max(job_id, (started_at, job_id)) AS latest_job, arg_max(status, (started_at, job_id)) AS latest_status,
    arg_max(last_batch, (started_at, job_id)) AS latest_last_batch
  FROM r WHERE scenario IS NOT NULL GROUP BY scenario
)
SELECT p.scenario, p.batch, p.batch_seed, lr.latest_job AS interrupted_job
FROM plan p JOIN latest_run lr ON lr.scenario = p.scenario
WHERE lr.latest_status <> 'finished' AND p.batch >= greatest(1, coalesce(lr.latest_last_batch, 1))
