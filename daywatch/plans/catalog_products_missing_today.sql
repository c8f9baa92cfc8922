-- Active catalogue codes of existing stores not observed for their customer and store on as_of.
SELECT DISTINCT p.customer_id AS customers_id, s.name AS online_store, p.rpc
FROM products p JOIN online_stores s ON p.online_store_id = s.id
WHERE p.active = 1 AND p.rpc IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_hist h
                  WHERE h.report_date = ${as_of} AND h.customers_id = p.customer_id
                    AND h.online_store = s.name AND h.trusted_rpc = p.rpc)
