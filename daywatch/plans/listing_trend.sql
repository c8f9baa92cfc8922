-- Listing count per store and day over the eight days ending as_of; null keys kept; today labelled TDAY.
SELECT report_date,
       CASE WHEN report_date = ${as_of} THEN 'TDAY' ELSE strftime(report_date, '%Y-%m-%d') END AS day_label,
       region, online_store, CAST(count(trusted_rpc) AS BIGINT) AS rpc_count
FROM product_hist
WHERE report_date BETWEEN ${week_ago} AND ${as_of}
GROUP BY report_date, region, online_store
