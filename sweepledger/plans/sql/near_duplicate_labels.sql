-- Labels whose NFC, trimmed, lower-cased form is shared with another label.
WITH labels AS (SELECT DISTINCT scenario FROM scenario_requests WHERE scenario IS NOT NULL),
n AS (SELECT scenario, lower(trim(nfc_normalize(scenario))) AS normal_form FROM labels)
SELECT scenario, normal_form, count(*) OVER (PARTITION BY normal_form) AS variants FROM n
QUALIFY count(*) OVER (PARTITION BY normal_form) > 1
