-- Runs started and finished per UTC day, counting only runs with a Started banner.
WITH l AS (SELECT DISTINCT job_id, log_file, line_no, line FROM launcher_log),
j AS (
  SELECT job_id,
    arg_min(regexp_extract(line, '^##------ (.*) ------## - Started scenario (.*)$', 2), (log_file, line_no))
      FILTER (WHERE regexp_matches(line, '^##------ (.*) ------## - Started scenario (.*)$')) AS scenario,
    arg_min(try_strptime(regexp_extract(regexp_extract(line, '^##------ (.*) ------## - Started scenario (.*)$', 1), '^\s*[A-Za-z]{3}\s+(.*)$', 1), '%b %d %H:%M:%S %Y'), (log_file, line_no))
      FILTER (WHERE regexp_matches(line, '^##------ (.*) ------## - Started scenario (.*)$')) AS started_at,
    arg_min(try_strptime(regexp_extract(regexp_extract(line, '^##------ (.*) ------## - Finished scenario (.*)$', 1), '^\s*[A-Za-z]{3}\s+(.*)$', 1), '%b %d %H:%M:%S %Y'), (log_file, line_no))
      FILTER (WHERE regexp_matches(line, '^##------ (.*) ------## - Finished scenario (.*)$')) AS finished_at
  FROM l GROUP BY job_id
),
r AS (SELECT * FROM j WHERE scenario IS NOT NULL),
d AS (
  SELECT CAST(started_at AS DATE) AS day, 1 AS s, 0 AS f, scenario FROM r WHERE started_at IS NOT NULL
  UNION ALL
  SELECT CAST(finished_at AS DATE), 0, 1, NULL FROM r WHERE finished_at IS NOT NULL
)
SELECT day, sum(s) AS started, sum(f) AS finished, count(DISTINCT scenario) AS scenarios_started FROM d GROUP BY day
