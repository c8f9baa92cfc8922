-- Per day: all rows and rows lacking each key value.
SELECT report_date,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE region IS NULL) AS BIGINT) AS null_region,
       CAST(count(*) FILTER (WHERE online_store IS NULL) AS BIGINT) AS null_online_store,
       CAST(count(*) FILTER (WHERE customers_id IS NULL) AS BIGINT) AS null_customers_id,
       CAST(count(*) FILTER (WHERE brand_owner IS NULL) AS BIGINT) AS null_brand_owner,
       CAST(count(*) FILTER (WHERE trusted_rpc IS NULL) AS BIGINT) AS null_trusted_rpc,
       CAST(count(*) FILTER (WHERE availability IS NULL) AS BIGINT) AS null_availability
FROM product_hist GROUP BY report_date
