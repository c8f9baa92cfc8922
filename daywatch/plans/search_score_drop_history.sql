-- Search score drop per market, store, owner and customer for every date from the second-earliest to the latest.
WITH dates AS (SELECT DISTINCT report_date FROM search_hist),
bounds AS (
    SELECT (SELECT min(report_date) FROM dates WHERE report_date > (SELECT min(report_date) FROM dates)) AS lo,
           (SELECT max(report_date) FROM dates) AS hi
),
days AS (
    SELECT CAST(g AS DATE) AS d FROM bounds, unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS u(g)
    WHERE lo IS NOT NULL
),
per_day AS (
    SELECT report_date, market, online_store, brand_owner, customers_id, round(avg(score), 0) AS v
    FROM search_hist
    WHERE market IS NOT NULL AND online_store IS NOT NULL AND brand_owner IS NOT NULL AND customers_id IS NOT NULL
    GROUP BY report_date, market, online_store, brand_owner, customers_id
),
t AS (SELECT days.d, p.* FROM days JOIN per_day p ON p.report_date = days.d),
y AS (SELECT days.d, p.* FROM days JOIN per_day p ON p.report_date = days.d - 1),
j AS (
    SELECT coalesce(t.d, y.d) AS report_date,
           coalesce(t.market, y.market) AS region,
           coalesce(t.online_store, y.online_store) AS online_store,
           coalesce(t.brand_owner, y.brand_owner) AS brand_owner,
           coalesce(t.customers_id, y.customers_id) AS customers_id,
           CAST(coalesce(t.v, 0) AS DOUBLE) AS tday,
           CAST(coalesce(y.v, 0) AS DOUBLE) AS yday
    FROM t FULL OUTER JOIN y
      ON t.d = y.d AND t.market = y.market AND t.online_store = y.online_store
     AND t.brand_owner = y.brand_owner AND t.customers_id = y.customers_id
)
SELECT report_date, region, online_store, brand_owner, customers_id, tday, yday
FROM j
WHERE tday - yday < 1 AND abs(tday - yday) > 50
  AND CASE WHEN yday = 0 THEN tday <> 0 ELSE abs(tday - yday) / yday > 0.05 END
