-- Discovered regions without any listing row on as_of.
WITH r AS (
    SELECT DISTINCT right(c.name, 2) AS region
    FROM products p
    JOIN online_stores s ON p.online_store_id = s.id
    JOIN customers c ON p.customer_id = c.id
    WHERE right(c.name, 2) IS NOT NULL AND right(c.name, 2) NOT IN ('al', 'rd', 'pe')
)
SELECT region FROM r
WHERE NOT EXISTS (SELECT 1 FROM product_hist h WHERE h.report_date = ${as_of} AND h.region = r.region)
