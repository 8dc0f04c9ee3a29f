-- One record per run from its console lines; re-shipped lines count once.
WITH l AS (
  SELECT DISTINCT job_id, log_file, line_no, line, host FROM launcher_log
),
t AS (
  SELECT *,
    regexp_matches(line, '^##------ (.*) ------## - Started scenario (.*)$') AS is_started,
    regexp_matches(line, '^##------ (.*) ------## - Finished scenario (.*)$') AS is_finished,
    regexp_extract(line, '^##------ (.*) ------## - (Started|Finished) scenario (.*)$', 3) AS label,
    try_strptime(regexp_extract(regexp_extract(line, '^##------ (.*) ------## - (Started|Finished) scenario (.*)$', 1), '^\s*[A-Za-z]{3}\s+(.*)$', 1),
             '%b %d %H:%M:%S %Y') AS banner_at,
    TRY_CAST(regexp_extract(line, '^Running simulation, batch (\d+) of (\d+)\s*$', 1) AS BIGINT) AS b,
    TRY_CAST(regexp_extract(line, '^Running simulation, batch (\d+) of (\d+)\s*$', 2) AS BIGINT) AS n,
    ends_with(log_file, '.err') AS is_err
  FROM l
),
j AS (
  SELECT job_id,
    arg_min(label, (log_file, line_no)) FILTER (WHERE is_started) AS scenario,
    arg_min(banner_at, (log_file, line_no)) FILTER (WHERE is_started) AS started_at,
    arg_min(banner_at, (log_file, line_no)) FILTER (WHERE is_finished) AS finished_at,
    bool_or(is_finished) AS has_finished,
    arg_max(n, (b, n)) FILTER (WHERE b IS NOT NULL) AS batches_total,
    max(b) AS last_batch,
    bool_or(is_err AND (starts_with(line, 'Missing required environment variable:') OR starts_with(line, 'ValueError:')
            OR starts_with(line, 'MODEL_PATH is not a directory:'))) AS config_error,
    bool_or(contains(line, 'DUE TO TIME LIMIT')) AS timed_out,
    bool_or(contains(line, 'non-zero exit status')) AS failed,
    arg_max(line, line_no) FILTER (WHERE is_err) AS error_line
  FROM t GROUP BY job_id
)
SELECT job_id, scenario, timezone('UTC', started_at) AS started_at, timezone('UTC', finished_at) AS finished_at,
  batches_total, last_batch,
  CASE WHEN has_finished THEN 'finished' WHEN config_error THEN 'config_error' WHEN timed_out THEN 'timed_out'
       WHEN failed THEN 'failed' ELSE 'unknown' END AS status,
  error_line
FROM j
