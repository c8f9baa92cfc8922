-- Rows per customer and day, share of the day's rows, distinct stores.
WITH c AS (
    SELECT report_date, customers_id, count(*) AS n_rows, count(DISTINCT online_store) AS n_stores
    FROM product_hist GROUP BY report_date, customers_id
), d AS (SELECT report_date, count(*) AS day_rows FROM product_hist GROUP BY report_date)
SELECT c.report_date, c.customers_id, CAST(c.n_rows AS BIGINT) AS n_rows,
       CAST(c.n_rows AS DOUBLE) / d.day_rows AS share, CAST(c.n_stores AS BIGINT) AS n_stores
FROM c JOIN d USING (report_date)
