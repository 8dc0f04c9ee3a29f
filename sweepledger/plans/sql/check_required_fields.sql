-- Each request row with the first of its eight settings that is null or empty.
SELECT scenario, first_year, last_year, population, starting_seed, runs_per_batch, batches, model_path,
  CASE
    WHEN scenario IS NULL OR scenario = '' THEN 'scenario'
    WHEN first_year IS NULL OR first_year = '' THEN 'first_year'
    WHEN last_year IS NULL OR last_year = '' THEN 'last_year'
    WHEN population IS NULL OR population = '' THEN 'population'
    WHEN starting_seed IS NULL OR starting_seed = '' THEN 'starting_seed'
    WHEN runs_per_batch IS NULL OR runs_per_batch = '' THEN 'runs_per_batch'
    WHEN batches IS NULL OR batches = '' THEN 'batches'
    WHEN model_path IS NULL OR model_path = '' THEN 'model_path'
  END AS missing_field
FROM scenario_requests
