-- Listing count per store today and yesterday with every difference measure, unfiltered.
WITH d AS (
    SELECT report_date, region, online_store, count(trusted_rpc) AS n
    FROM product_hist
    WHERE report_date IN (${as_of}, ${yday}) AND region IS NOT NULL AND online_store IS NOT NULL
    GROUP BY report_date, region, online_store
), t AS (SELECT * FROM d WHERE report_date = ${as_of}),
   y AS (SELECT * FROM d WHERE report_date = ${yday}),
   j AS (
    SELECT coalesce(t.region, y.region) AS region,
           coalesce(t.online_store, y.online_store) AS online_store,
           CAST(coalesce(t.n, 0) AS BIGINT) AS tday,
           CAST(coalesce(y.n, 0) AS BIGINT) AS yday
    FROM t FULL OUTER JOIN y ON t.region = y.region AND t.online_store = y.online_store
)
SELECT region, online_store, tday, yday,
       CAST(tday - yday AS BIGINT) AS nom_diff,
       CAST(abs(tday - yday) AS BIGINT) AS abs_diff,
       CASE WHEN yday = 0 THEN NULL ELSE CAST(abs(tday - yday) AS DOUBLE) / yday END AS dec_diff,
       CASE WHEN yday = 0 THEN NULL ELSE CAST(tday AS DOUBLE) / yday END AS change
FROM j
