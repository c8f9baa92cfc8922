-- Customers on a daily schedule, or on a weekly one for the weekday of as_of (exact text).
SELECT DISTINCT customer_id AS customers_id FROM customers_reports
WHERE frequency = 'daily' OR (frequency = 'weekly' AND day = dayname(${as_of}))
