-- Catalogue codes per customer and store joined to existing stores and customers; CPC when any row is active.
SELECT right(c.name, 2) AS region, p.customer_id AS customers_id, p.online_store_id, s.name AS online_store,
       c.name AS brand_owner, CAST(count(p.rpc) AS BIGINT) AS rpc_count,
       CASE WHEN bool_or(p.active = 1) THEN 'CPC' ELSE 'NOT IN CPC' END AS cpc_status
FROM products p
JOIN online_stores s ON p.online_store_id = s.id
JOIN customers c ON p.customer_id = c.id
GROUP BY p.customer_id, p.online_store_id, s.name, c.name
