-- Per root and UTC day: listings, entries in the day's last listing, names new that day.
WITH e AS (SELECT DISTINCT job_id, phase, root, listed_at, name, CAST(timezone('UTC', listed_at) AS DATE) AS day FROM output_listing),
l AS (SELECT DISTINCT job_id, phase, root, listed_at, day FROM e),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY root, day ORDER BY listed_at DESC, job_id DESC,
    CASE phase WHEN 'before' THEN 0 WHEN 'after' THEN 1 ELSE 2 END DESC) AS rn,
    count(*) OVER (PARTITION BY root, day) AS listings
  FROM l
),
last_size AS (
  SELECT r.root, r.day, r.listings, (SELECT count(DISTINCT name) FROM e WHERE e.job_id = r.job_id AND e.phase = r.phase) AS entries_at_end
  FROM ranked r WHERE rn = 1
),
firsts AS (SELECT root, name, min(day) AS day FROM e GROUP BY root, name),
new_names AS (SELECT root, day, count(*) AS new_names FROM firsts GROUP BY root, day)
SELECT s.root, s.day, s.listings, s.entries_at_end, coalesce(n.new_names, 0) AS new_names
FROM last_size s LEFT JOIN new_names n ON n.root = s.root AND n.day = s.day
