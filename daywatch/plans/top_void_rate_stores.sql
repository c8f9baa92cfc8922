-- The ten stores with the highest share of void coded rows today.
WITH s AS (
    SELECT region, online_store,
           CAST(count(trusted_rpc) FILTER (WHERE availability = 'void') AS BIGINT) AS n_void,
           CAST(count(trusted_rpc) AS BIGINT) AS n_rpc
    FROM product_hist
    WHERE report_date = ${as_of} AND region IS NOT NULL AND online_store IS NOT NULL
    GROUP BY region, online_store
), r AS (
    SELECT *, CAST(n_void AS DOUBLE) / n_rpc AS void_share FROM s WHERE n_rpc > 0
)
SELECT CAST(row_number() OVER (ORDER BY void_share DESC, n_void DESC, region, online_store) AS INTEGER) AS rank,
       region, online_store, n_void, n_rpc, void_share
FROM r ORDER BY rank LIMIT 10
