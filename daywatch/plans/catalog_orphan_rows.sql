-- Catalogue rows whose store or customer does not exist, per (customer_id, online_store_id).
SELECT p.customer_id, p.online_store_id,
       CASE WHEN s.id IS NULL AND c.id IS NULL THEN 'both' WHEN s.id IS NULL THEN 'store' ELSE 'customer' END AS missing,
       CAST(count(*) AS BIGINT) AS n_rows
FROM products p
LEFT JOIN online_stores s ON p.online_store_id = s.id
LEFT JOIN customers c ON p.customer_id = c.id
WHERE s.id IS NULL OR c.id IS NULL
GROUP BY p.customer_id, p.online_store_id, missing
