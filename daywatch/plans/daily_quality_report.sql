-- Status of every daily check for every region with rows on as_of or the day before.
WITH e AS (${run_checks}),
scope AS (
    SELECT DISTINCT region FROM (
        SELECT region FROM product_hist WHERE report_date IN (${as_of}, ${yday})
        UNION ALL
        SELECT market FROM search_hist WHERE report_date IN (${as_of}, ${yday})
    ) r WHERE region IS NOT NULL
),
sections AS (
    SELECT * FROM (VALUES
        ('product_count_change', 1), ('unknown_availability', 2), ('void_spike_by_store', 3),
        ('void_spike_store_mean', 4), ('void_spike_by_customer', 5), ('availability_shift_by_store', 6),
        ('availability_shift_by_customer', 7), ('search_term_coverage_shift', 8), ('search_score_drop', 9),
        ('review_count_drop', 10), ('rating_shift', 11), ('price_change_drop', 12)
    ) AS s(check_id, section_order)
),
counts AS (SELECT region, check_id, count(*) AS n FROM e GROUP BY region, check_id)
SELECT ${as_of} AS report_date, scope.region, sections.check_id,
       CAST(sections.section_order AS INTEGER) AS section_order,
       CAST(coalesce(counts.n, 0) AS BIGINT) AS n_exceptions,
       CASE WHEN coalesce(counts.n, 0) = 0 THEN 'NO CHANGE TODAY' ELSE 'EXCEPTIONS' END AS status
FROM scope CROSS JOIN sections
LEFT JOIN counts ON counts.region = scope.region AND counts.check_id = sections.check_id
