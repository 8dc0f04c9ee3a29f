-- Entries present in both listings of a run whose modification time changed.
WITH e AS (SELECT DISTINCT job_id, phase, root, name, modified_at, size_bytes FROM output_listing)
SELECT b.job_id, b.root, b.name, b.modified_at AS modified_before, a.modified_at AS modified_after,
  b.size_bytes AS size_before, a.size_bytes AS size_after
FROM e b JOIN e a ON a.job_id = b.job_id AND a.name = b.name
WHERE b.phase = 'before' AND a.phase = 'after'
  AND b.modified_at IS NOT NULL AND a.modified_at IS NOT NULL AND b.modified_at <> a.modified_at
