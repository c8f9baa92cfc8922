-- Catalogue CPC / not-in-CPC counts beside observed coded rows today and yesterday per region, store and customer.
WITH cat AS (
    SELECT right(c.name, 2) AS region, s.name AS online_store, p.customer_id AS customers_id,
           count(p.rpc) AS n, bool_or(p.active = 1) AS is_cpc
    FROM products p
    JOIN online_stores s ON p.online_store_id = s.id
    JOIN customers c ON p.customer_id = c.id
    GROUP BY p.customer_id, p.online_store_id, s.name, c.name
), cat_key AS (
    SELECT region, online_store, customers_id,
           sum(CASE WHEN is_cpc THEN n ELSE 0 END) AS cpc, sum(CASE WHEN is_cpc THEN 0 ELSE n END) AS not_in_cpc
    FROM cat WHERE region IS NOT NULL AND online_store IS NOT NULL AND customers_id IS NOT NULL
    GROUP BY region, online_store, customers_id
), obs AS (
    SELECT region, online_store, customers_id,
           count(trusted_rpc) FILTER (WHERE report_date = ${as_of}) AS tday,
           count(trusted_rpc) FILTER (WHERE report_date = ${yday}) AS yday
    FROM product_hist
    WHERE report_date IN (${as_of}, ${yday})
      AND region IS NOT NULL AND online_store IS NOT NULL AND customers_id IS NOT NULL
    GROUP BY region, online_store, customers_id
)
SELECT coalesce(c.region, o.region) AS region, coalesce(c.online_store, o.online_store) AS online_store,
       coalesce(c.customers_id, o.customers_id) AS customers_id,
       CAST(coalesce(c.cpc, 0) AS BIGINT) AS cpc, CAST(coalesce(c.not_in_cpc, 0) AS BIGINT) AS not_in_cpc,
       CAST(coalesce(o.tday, 0) AS BIGINT) AS tday, CAST(coalesce(o.yday, 0) AS BIGINT) AS yday
FROM cat_key c FULL OUTER JOIN obs o
  ON c.region = o.region AND c.online_store = o.online_store AND c.customers_id = o.customers_id
