-- Final per-day listing counts per store (null groups kept), all rows however late.
SELECT report_date, region, online_store, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(trusted_rpc) AS BIGINT) AS n_rpc
FROM product_hist GROUP BY report_date, region, online_store
