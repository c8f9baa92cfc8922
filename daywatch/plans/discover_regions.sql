-- Distinct name suffixes of catalogued customers, minus the junk values (case-sensitive).
SELECT DISTINCT right(c.name, 2) AS region
FROM products p
JOIN online_stores s ON p.online_store_id = s.id
JOIN customers c ON p.customer_id = c.id
WHERE right(c.name, 2) IS NOT NULL AND right(c.name, 2) NOT IN ('al', 'rd', 'pe')
