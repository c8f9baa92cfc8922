-- Longest run of consecutive void days per (store, code) and the last date of the latest longest run.
WITH v AS (
    SELECT DISTINCT online_store, trusted_rpc, report_date FROM product_hist
    WHERE availability = 'void' AND online_store IS NOT NULL AND trusted_rpc IS NOT NULL
), g AS (
    SELECT *, (report_date - DATE '1970-01-01')
              - row_number() OVER (PARTITION BY online_store, trusted_rpc ORDER BY report_date) AS grp
    FROM v
), runs AS (
    SELECT online_store, trusted_rpc, count(*) AS len, max(report_date) AS run_end
    FROM g GROUP BY online_store, trusted_rpc, grp
)
SELECT online_store, trusted_rpc, CAST(len AS INTEGER) AS longest_streak, run_end AS streak_end
FROM (SELECT *, row_number() OVER (PARTITION BY online_store, trusted_rpc ORDER BY len DESC, run_end DESC) AS k FROM runs)
WHERE k = 1
