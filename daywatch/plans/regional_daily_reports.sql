-- Every section of each catalogue region's report, with a single row where its check found nothing.
WITH found AS (${run_checks}), regions AS (${discover_regions}),
sections(check_id, section_order) AS (VALUES
    ('product_count_change', 1), ('unknown_availability', 2), ('void_spike_by_store', 3), ('void_spike_store_mean', 4),
    ('void_spike_by_customer', 5), ('availability_shift_by_store', 6), ('availability_shift_by_customer', 7),
    ('search_term_coverage_shift', 8), ('search_score_drop', 9), ('review_count_drop', 10), ('rating_shift', 11),
    ('price_change_drop', 12))
SELECT CAST(${as_of} AS DATE) AS report_date, r.region, CAST(s.section_order AS INTEGER) AS section_order, s.check_id,
       CASE WHEN f.check_id IS NULL THEN 'NO CHANGE TODAY' ELSE 'EXCEPTIONS' END AS status,
       f.online_store, f.customers_id, f.brand_owner, f.availability, f.search_term, f.tday, f.yday, f.nom_diff
FROM regions r CROSS JOIN sections s LEFT JOIN found f ON f.region = r.region AND f.check_id = s.check_id
