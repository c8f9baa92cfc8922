-- Calendar dates strictly inside each store's loaded span on which it has no rows.
WITH loaded AS (
    SELECT DISTINCT region, online_store, report_date FROM product_hist
    WHERE region IS NOT NULL AND online_store IS NOT NULL
), span AS (
    SELECT region, online_store, min(report_date) AS lo, max(report_date) AS hi FROM loaded GROUP BY region, online_store
), cal AS (
    SELECT region, online_store, CAST(g AS DATE) AS report_date
    FROM span, unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS u(g)
)
SELECT c.region, c.online_store, c.report_date
FROM cal c
WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.region = c.region AND l.online_store = c.online_store
                                            AND l.report_date = c.report_date)
