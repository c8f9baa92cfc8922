-- Listing-count change per store and customer for every date from the second-earliest to the latest, against the day before.
WITH dates AS (SELECT DISTINCT report_date FROM product_hist),
bounds AS (
    SELECT (SELECT min(report_date) FROM dates WHERE report_date > (SELECT min(report_date) FROM dates)) AS lo,
           (SELECT max(report_date) FROM dates) AS hi
),
days AS (
    SELECT CAST(g AS DATE) AS d FROM bounds, unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS u(g)
    WHERE lo IS NOT NULL
),
per_day AS (
    SELECT report_date, region, online_store, customers_id, count(trusted_rpc) AS n
    FROM product_hist
    WHERE region IS NOT NULL AND online_store IS NOT NULL AND customers_id IS NOT NULL
    GROUP BY report_date, region, online_store, customers_id
),
t AS (SELECT days.d, p.region, p.online_store, p.customers_id, p.n FROM days JOIN per_day p ON p.report_date = days.d),
y AS (SELECT days.d, p.region, p.online_store, p.customers_id, p.n FROM days JOIN per_day p ON p.report_date = days.d - 1),
j AS (
    SELECT coalesce(t.d, y.d) AS report_date,
           coalesce(t.region, y.region) AS region,
           coalesce(t.online_store, y.online_store) AS online_store,
           coalesce(t.customers_id, y.customers_id) AS customers_id,
           CAST(coalesce(t.n, 0) AS BIGINT) AS tday,
           CAST(coalesce(y.n, 0) AS BIGINT) AS yday
    FROM t FULL OUTER JOIN y
      ON t.d = y.d AND t.region = y.region AND t.online_store = y.online_store AND t.customers_id = y.customers_id
)
SELECT report_date, region, online_store, customers_id, tday, yday, CAST(tday - yday AS BIGINT) AS nom_diff
FROM j WHERE tday <> yday
