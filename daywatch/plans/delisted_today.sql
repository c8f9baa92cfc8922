-- Listings (region, store, code) with a row yesterday and none today; smallest customer id among yesterday's rows.
WITH y AS (
    SELECT region, online_store, trusted_rpc, min(customers_id) AS customers_id FROM product_hist
    WHERE report_date = ${yday} AND region IS NOT NULL AND online_store IS NOT NULL AND trusted_rpc IS NOT NULL
    GROUP BY region, online_store, trusted_rpc
)
SELECT region, online_store, trusted_rpc, customers_id FROM y
WHERE NOT EXISTS (SELECT 1 FROM product_hist p WHERE p.report_date = ${as_of} AND p.region = y.region
                  AND p.online_store = y.online_store AND p.trusted_rpc = y.trusted_rpc)
