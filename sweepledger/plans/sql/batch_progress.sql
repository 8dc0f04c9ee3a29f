-- Per run, each batch it started and whether it completed.
WITH l AS (SELECT DISTINCT job_id, log_file, line_no, line FROM launcher_log),
b AS (
  SELECT job_id,
    CAST(regexp_extract(line, '^Running simulation, batch (\d+) of (\d+)\s*$', 1) AS BIGINT) AS batch,
    CAST(regexp_extract(line, '^Running simulation, batch (\d+) of (\d+)\s*$', 2) AS BIGINT) AS n
  FROM l WHERE regexp_matches(line, '^Running simulation, batch (\d+) of (\d+)\s*$')
),
started AS (SELECT job_id, batch, max(n) AS batches_total FROM b GROUP BY job_id, batch),
j AS (
  SELECT job_id,
    arg_min(regexp_extract(line, '^##------ (.*) ------## - Started scenario (.*)$', 2), (log_file, line_no))
      FILTER (WHERE regexp_matches(line, '^##------ (.*) ------## - Started scenario (.*)$')) AS scenario,
    bool_or(regexp_matches(line, '^##------ (.*) ------## - Finished scenario (.*)$')) AS fin
  FROM l GROUP BY job_id
)
SELECT s.job_id, j.scenario, s.batch, s.batches_total,
  (EXISTS (SELECT 1 FROM started x WHERE x.job_id = s.job_id AND x.batch = s.batch + 1) OR coalesce(j.fin, false)) AS completed
FROM started s LEFT JOIN j ON j.job_id = s.job_id
