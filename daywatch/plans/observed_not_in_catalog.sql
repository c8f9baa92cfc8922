-- Listings observed on as_of without any catalogue row for their customer, store name and code.
SELECT customers_id, online_store, trusted_rpc, CAST(count(*) AS BIGINT) AS n_rows
FROM product_hist h
WHERE report_date = ${as_of} AND customers_id IS NOT NULL AND online_store IS NOT NULL AND trusted_rpc IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p JOIN online_stores s ON p.online_store_id = s.id
                  WHERE p.customer_id = h.customers_id AND s.name = h.online_store AND p.rpc = h.trusted_rpc)
GROUP BY customers_id, online_store, trusted_rpc
