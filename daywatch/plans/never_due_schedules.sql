-- Schedule rows that can never make a customer due, grouped with nulls as values.
SELECT customer_id, frequency, day, CAST(count(*) AS BIGINT) AS n_rows
FROM customers_reports
WHERE NOT coalesce(frequency = 'daily'
                   OR (frequency = 'weekly'
                       AND day IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday')), FALSE)
GROUP BY customer_id, frequency, day
