-- Listing-count changes of the customers whose report is due on as_of.
SELECT * FROM (${product_count_change}) x
WHERE customers_id IN (
    SELECT customer_id FROM customers_reports
    WHERE frequency = 'daily' OR (frequency = 'weekly' AND day = dayname(${as_of}))
)
