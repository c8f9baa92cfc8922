-- Stores with rows yesterday and none today, with yesterday's row count.
SELECT y.region, y.online_store, CAST(y.n AS BIGINT) AS yday_rows
FROM (SELECT region, online_store, count(*) AS n FROM product_hist
      WHERE report_date = ${yday} AND region IS NOT NULL AND online_store IS NOT NULL
      GROUP BY region, online_store) y
WHERE NOT EXISTS (SELECT 1 FROM product_hist p
                  WHERE p.report_date = ${as_of} AND p.region = y.region AND p.online_store = y.online_store)
