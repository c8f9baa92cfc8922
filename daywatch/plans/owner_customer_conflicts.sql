-- Customers seen under more than one exact owner text on a day.
SELECT report_date, customers_id, CAST(count(DISTINCT brand_owner) AS BIGINT) AS n_owners,
       min(brand_owner) AS min_owner, max(brand_owner) AS max_owner
FROM product_hist WHERE customers_id IS NOT NULL AND brand_owner IS NOT NULL
GROUP BY report_date, customers_id HAVING count(DISTINCT brand_owner) > 1
