-- Rows per table and link: all, without a value, and with a value that leads nowhere.
WITH links AS (
    SELECT 'product_hist' AS table_name, 'customer' AS link, customers_id AS n, NULL AS t, customers_id IS NOT NULL AS known FROM product_hist
    UNION ALL SELECT 'product_hist', 'store', NULL, online_store, online_store IS NOT NULL FROM product_hist
    UNION ALL SELECT 'product_hist', 'owner', customers_id, brand_owner, customers_id IS NOT NULL AND brand_owner IS NOT NULL FROM product_hist
    UNION ALL SELECT 'search_hist', 'customer', customers_id, NULL, customers_id IS NOT NULL FROM search_hist
    UNION ALL SELECT 'search_hist', 'store', NULL, online_store, online_store IS NOT NULL FROM search_hist
    UNION ALL SELECT 'search_hist', 'owner', customers_id, brand_owner, customers_id IS NOT NULL AND brand_owner IS NOT NULL FROM search_hist
    UNION ALL SELECT 'geo_hist', 'customer', customers_id, NULL, customers_id IS NOT NULL FROM geo_hist
    UNION ALL SELECT 'geo_hist', 'store', NULL, online_store, online_store IS NOT NULL FROM geo_hist
    UNION ALL SELECT 'geo_hist', 'owner', customers_id, brand_owner, customers_id IS NOT NULL AND brand_owner IS NOT NULL FROM geo_hist
    UNION ALL SELECT 'products', 'customer', customer_id, NULL, customer_id IS NOT NULL FROM products
    UNION ALL SELECT 'products', 'store', online_store_id, NULL, online_store_id IS NOT NULL FROM products
    UNION ALL SELECT 'customers_reports', 'customer', customer_id, NULL, customer_id IS NOT NULL FROM customers_reports
), checked AS (
    SELECT *, known AND NOT CASE link
        WHEN 'customer' THEN n IN (SELECT id FROM customers)
        WHEN 'owner' THEN (n, t) IN (SELECT (id, name) FROM customers WHERE name IS NOT NULL)
        ELSE coalesce(n IN (SELECT id FROM online_stores), false) OR coalesce(t IN (SELECT name FROM online_stores), false)
    END AS broken
    FROM links
)
SELECT table_name, link, count(*) AS n_rows, count(*) FILTER (NOT known) AS n_null, count(*) FILTER (broken) AS n_broken,
       count(DISTINCT (n, t)) FILTER (broken) AS n_broken_values
FROM checked GROUP BY table_name, link
