-- Distinct non-null regions where at least one daily check fired on as_of.
SELECT DISTINCT region FROM (${run_checks}) e WHERE region IS NOT NULL
