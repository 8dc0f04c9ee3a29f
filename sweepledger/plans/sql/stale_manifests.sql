-- Stored manifests whose label's latest run did not finish.
WITH l AS (SELECT DISTINCT job_id, log_file, line_no, line FROM launcher_log),
j AS (
  SELECT job_id,
    arg_min(regexp_extract(line, '^##------ (.*) ------## - Started scenario (.*)$', 2), (log_file, line_no))
      FILTER (WHERE regexp_matches(line, '^##------ (.*) ------## - Started scenario (.*)$')) AS scenario,
    arg_min(try_strptime(regexp_extract(regexp_extract(line, '^##------ (.*) ------## - Started scenario (.*)$', 1), '^\s*[A-Za-z]{3}\s+(.*)$', 1), '%b %d %H:%M:%S %Y'), (log_file, line_no))
      FILTER (WHERE regexp_matches(line, '^##------ (.*) ------## - Started scenario (.*)$')) AS started_at,
    bool_or(regexp_matches(line, '^##------ (.*) ------## - Finished scenario (.*)$')) AS fin,
    bool_or(ends_with(log_file, '.err') AND (starts_with(line, 'Missing required environment variable:') OR starts_with(line, 'ValueError:')
            OR starts_with(line, 'MODEL_PATH is not a directory:'))) AS ce,
    bool_or(contains(line, 'DUE TO TIME LIMIT')) AS tl,
    bool_or(contains(line, 'non-zero exit status')) AS nz
  FROM l GROUP BY job_id
),
r AS (
  SELECT job_id, scenario, started_at,
    CASE WHEN fin THEN 'finished' WHEN ce THEN 'config_error' WHEN tl THEN 'timed_out' WHEN nz THEN 'failed' ELSE 'unknown' END AS status
  FROM j WHERE scenario IS NOT NULL
),
latest AS (
  SELECT scenario, arg_max(job_id, (started_at, job_id)) AS latest_job, arg_max(status, (started_at, job_id)) AS latest_status
  FROM r GROUP BY scenario
),
stored AS (SELECT scenario, max(published_at) AS published_at, count(path) AS stored_lines FROM published_manifests GROUP BY scenario)
SELECT s.scenario, s.published_at, s.stored_lines, l.latest_job, l.latest_status
FROM stored s JOIN latest l ON l.scenario = s.scenario
WHERE l.latest_status <> 'finished'
