-- Persons on two or more well-formed data lines of one ingested file.
WITH l AS (
  SELECT file_path, line_no, line,
    length(regexp_replace(line, '"[^"]*"', '', 'g')) - length(replace(regexp_replace(line, '"[^"]*"', '', 'g'), ',', '')) + 1 AS fields
  FROM population_lines
  WHERE regexp_full_match(regexp_extract(file_path, '[^/]*$', 0), 'population_initial_UK_[^/]*\.csv')
),
h AS (SELECT file_path, first(fields) AS header_fields FROM l WHERE line_no = 1 GROUP BY file_path),
d AS (
  SELECT l.file_path, l.line, TRY_CAST(regexp_replace(split_part(l.line, ',', 1), '^"(.*)"$', '\1') AS BIGINT) AS person_id
  FROM l JOIN h ON h.file_path = l.file_path
  WHERE l.line_no > 1 AND l.line <> '' AND l.fields = h.header_fields
)
SELECT file_path, person_id, count(*) AS occurrences, min(line) = max(line) AS identical
FROM d WHERE person_id IS NOT NULL GROUP BY file_path, person_id HAVING count(*) >= 2
