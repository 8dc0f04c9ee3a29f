-- Per population file: country, ingest-pattern match, header check, data and malformed lines.
WITH l AS (
  SELECT file_path, line_no, line, regexp_extract(file_path, '[^/]*$', 0) AS base,
    length(regexp_replace(line, '"[^"]*"', '', 'g')) - length(replace(regexp_replace(line, '"[^"]*"', '', 'g'), ',', '')) + 1 AS fields
  FROM population_lines
),
h AS (SELECT file_path, first(line) AS header, first(fields) AS header_fields FROM l WHERE line_no = 1 GROUP BY file_path),
f AS (SELECT DISTINCT file_path, base FROM l WHERE starts_with(base, 'population_initial_'))
SELECT f.file_path,
  regexp_extract(f.base, '^population_initial_([^_]*)', 1) AS country,
  regexp_full_match(f.base, 'population_initial_UK_[^/]*\.csv') AS matches_pattern,
  coalesce(h.header = 'person_id,household_id,benefit_unit_id,age,sex,region,education,activity,weekly_hours,gross_monthly_earnings,weight', false) AS header_ok,
  (SELECT count(*) FROM l WHERE l.file_path = f.file_path AND l.line_no > 1 AND l.line <> '') AS data_lines,
  (SELECT count(*) FROM l WHERE l.file_path = f.file_path AND l.line_no > 1 AND l.line <> '' AND l.fields IS DISTINCT FROM h.header_fields) AS bad_lines
FROM f LEFT JOIN h ON h.file_path = f.file_path
