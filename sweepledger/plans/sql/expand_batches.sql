-- One seeded row per batch of each distinct fully valid settings tuple.
WITH base AS (
  SELECT row_number() OVER () AS rid, * FROM scenario_requests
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
valid AS (SELECT DISTINCT scenario, v_first_year AS first_year, v_last_year AS last_year, v_population AS population, v_starting_seed AS starting_seed, v_runs_per_batch AS runs_per_batch, v_batches AS batches, model_path FROM checked WHERE fail IS NULL)
SELECT scenario, b AS batch, starting_seed + (b - 1) * runs_per_batch AS batch_seed,
  first_year, last_year, population, starting_seed, runs_per_batch, batches, model_path
FROM valid, LATERAL (SELECT unnest(range(1, batches + 1)) AS b) t
WHERE batches > 0
