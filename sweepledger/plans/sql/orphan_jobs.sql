-- Runs that cannot be tied together across listings, logs and requests.
WITH l AS (SELECT DISTINCT job_id, log_file, line_no, line FROM launcher_log),
banner AS (
  SELECT job_id,
    arg_min(regexp_extract(line, '^##------ (.*) ------## - Started scenario (.*)$', 2), (log_file, line_no)) AS label
  FROM l WHERE regexp_matches(line, '^##------ (.*) ------## - Started scenario (.*)$') GROUP BY job_id
)
SELECT DISTINCT job_id, 'no_log' AS problem FROM output_listing WHERE job_id NOT IN (SELECT job_id FROM launcher_log)
UNION
SELECT job_id, 'no_request' FROM banner WHERE label NOT IN (SELECT scenario FROM scenario_requests WHERE scenario IS NOT NULL)
UNION
SELECT DISTINCT b.job_id, 'label_mismatch' FROM banner b JOIN output_listing o ON o.job_id = b.job_id WHERE o.scenario <> b.label
