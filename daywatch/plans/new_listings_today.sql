-- Listings (region, store, code) with a row today and none yesterday; smallest customer id among today's rows.
WITH t AS (
    SELECT region, online_store, trusted_rpc, min(customers_id) AS customers_id FROM product_hist
    WHERE report_date = ${as_of} AND region IS NOT NULL AND online_store IS NOT NULL AND trusted_rpc IS NOT NULL
    GROUP BY region, online_store, trusted_rpc
)
SELECT region, online_store, trusted_rpc, customers_id FROM t
WHERE NOT EXISTS (SELECT 1 FROM product_hist p WHERE p.report_date = ${yday} AND p.region = t.region
                  AND p.online_store = t.online_store AND p.trusted_rpc = t.trusted_rpc)
