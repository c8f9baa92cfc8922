-- Listing count per store today vs the same weekday a week earlier; swing beyond 10 and 20 percent.
WITH d AS (
    SELECT report_date, region, online_store, count(trusted_rpc) AS n
    FROM product_hist
    WHERE report_date IN (${as_of}, ${week_ago}) AND region IS NOT NULL AND online_store IS NOT NULL
    GROUP BY report_date, region, online_store
), t AS (SELECT * FROM d WHERE report_date = ${as_of}),
   b AS (SELECT * FROM d WHERE report_date = ${week_ago}),
   j AS (
    SELECT coalesce(t.region, b.region) AS region,
           coalesce(t.online_store, b.online_store) AS online_store,
           CAST(coalesce(t.n, 0) AS BIGINT) AS tday,
           CAST(coalesce(b.n, 0) AS BIGINT) AS base_count
    FROM t FULL OUTER JOIN b ON t.region = b.region AND t.online_store = b.online_store
)
SELECT region, online_store, tday, base_count
FROM j
WHERE abs(tday - base_count) > 10
  AND CASE WHEN base_count = 0 THEN tday <> 0
           ELSE CAST(tday AS DOUBLE) / base_count <= 0.8 OR CAST(tday AS DOUBLE) / base_count >= 1.2 END
