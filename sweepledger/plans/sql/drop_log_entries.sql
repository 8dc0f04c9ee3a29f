-- Distinct (root, name) entries whose name does not end in 'logs'.
SELECT DISTINCT root, name FROM output_listing WHERE NOT ends_with(name, 'logs')
