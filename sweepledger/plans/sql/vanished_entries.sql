-- Per run with both listings, the before names missing from its after listing.
WITH e AS (SELECT DISTINCT job_id, phase, root, name FROM output_listing)
SELECT DISTINCT b.job_id, b.root, b.name
FROM e b
WHERE b.phase = 'before'
  AND b.job_id IN (SELECT job_id FROM e WHERE phase = 'after')
  AND NOT EXISTS (SELECT 1 FROM e a WHERE a.phase = 'after' AND a.job_id = b.job_id AND a.name = b.name)
