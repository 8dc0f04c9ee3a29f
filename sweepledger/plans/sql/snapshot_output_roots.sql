-- The before listings, one row per (job_id, name).
SELECT DISTINCT job_id, scenario, root, name, entry_type, size_bytes, modified_at, listed_at
FROM output_listing WHERE phase = 'before'
