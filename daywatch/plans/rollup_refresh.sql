-- For each day of captures and report date: rows and rollup groups it brought, and those there were after it.
WITH days AS (
    SELECT DISTINCT CAST(captured_at AS DATE) AS load_date, report_date FROM product_hist
), rows AS (
    SELECT CAST(captured_at AS DATE) AS load_date, report_date,
           hash(region, online_store, customers_id, brand_owner, availability) AS key
    FROM product_hist
)
SELECT d.load_date, d.report_date,
       count(*) FILTER (r.load_date = d.load_date) AS n_new, count(*) AS n_total,
       count(DISTINCT r.key) FILTER (r.load_date = d.load_date) AS n_changed, count(DISTINCT r.key) AS n_groups
FROM days d JOIN rows r ON r.report_date = d.report_date AND r.load_date <= d.load_date
GROUP BY d.load_date, d.report_date
