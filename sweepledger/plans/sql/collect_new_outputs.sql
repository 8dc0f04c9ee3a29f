-- Per finished run: names of its after listing missing from its before listing, less log folders.
WITH e AS (SELECT DISTINCT job_id, phase, scenario, root, name FROM output_listing),
a AS (SELECT * FROM e WHERE phase = 'after'),
b AS (SELECT * FROM e WHERE phase = 'before')
SELECT DISTINCT a.job_id, a.scenario, a.root, a.name
FROM a
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.job_id = a.job_id AND b.name = a.name)
  AND NOT ends_with(a.name, 'logs')
