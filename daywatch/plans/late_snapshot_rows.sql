-- Rows captured at or after the UTC midnight ending their report date, per day and store (null groups kept).
WITH r AS (
    SELECT report_date, region, online_store,
           CAST(floor(epoch_us(captured_at) / 86400000000) AS BIGINT) - (report_date - DATE '1970-01-01') AS delay
    FROM product_hist
)
SELECT report_date, region, online_store,
       CAST(count(*) FILTER (WHERE delay >= 1) AS BIGINT) AS n_late,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(max(delay) FILTER (WHERE delay >= 1) AS INTEGER) AS max_delay_days
FROM r GROUP BY report_date, region, online_store
HAVING count(*) FILTER (WHERE delay >= 1) > 0
