-- Every distinct non-empty numeric setting text and how it reads as a 64-bit integer.
WITH texts AS (
  SELECT DISTINCT text FROM (
    SELECT first_year AS text FROM scenario_requests UNION ALL SELECT last_year AS text FROM scenario_requests UNION ALL SELECT population AS text FROM scenario_requests UNION ALL SELECT starting_seed AS text FROM scenario_requests UNION ALL SELECT runs_per_batch AS text FROM scenario_requests UNION ALL SELECT batches AS text FROM scenario_requests
  ) WHERE text IS NOT NULL AND text <> ''
),
parsed AS (
  SELECT text,
    CASE WHEN regexp_full_match(text, '[ \t\n\v\f\r]*[+-]?([0-9]+(_[0-9]+)*(\.([0-9]+(_[0-9]+)*)?)?|\.[0-9]+(_[0-9]+)*)([eE][+-]?[0-9]+(_[0-9]+)*)?[ \t\n\v\f\r]*')
          AND abs(TRY_CAST(translate(text, ' _' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13), '') AS DOUBLE)) < 9223372036854775808.0
         THEN CAST(trunc(TRY_CAST(translate(text, ' _' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13), '') AS DOUBLE)) AS BIGINT)
    END AS value
  FROM texts
)
SELECT text, value IS NOT NULL AS valid, value FROM parsed
