-- Final unknown-availability coded-row counts per day, store, customer and owner (null groups kept).
SELECT report_date, region, online_store, customers_id, brand_owner, CAST(count(trusted_rpc) AS BIGINT) AS rpc_count
FROM product_hist WHERE availability = 'unknown'
GROUP BY report_date, region, online_store, customers_id, brand_owner
