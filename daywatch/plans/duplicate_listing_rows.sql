-- Store-day-code groups with more than one row; n_identical counts copies beyond the first of identical rows.
WITH g AS (
    SELECT report_date, online_store, trusted_rpc, count(*) AS n_rows
    FROM product_hist WHERE online_store IS NOT NULL AND trusted_rpc IS NOT NULL
    GROUP BY report_date, online_store, trusted_rpc
), d AS (
    SELECT report_date, online_store, trusted_rpc, count(*) AS n_distinct
    FROM (SELECT DISTINCT * FROM product_hist WHERE online_store IS NOT NULL AND trusted_rpc IS NOT NULL) x
    GROUP BY report_date, online_store, trusted_rpc
)
SELECT g.report_date, g.online_store, g.trusted_rpc, CAST(g.n_rows AS BIGINT) AS n_rows,
       CAST(g.n_rows - d.n_distinct AS BIGINT) AS n_identical
FROM g JOIN d USING (report_date, online_store, trusted_rpc)
WHERE g.n_rows > 1
