-- Longest runs of consecutive dates on which a repaired listing has a row and keeps its values.
WITH clean AS (${clean_listing_history}),
dated AS (
    SELECT *, report_date - CAST(row_number() OVER (
        PARTITION BY online_store, customers_id, trusted_rpc, region, brand_owner, brand, availability ORDER BY report_date
    ) AS INTEGER) AS island
    FROM clean
)
SELECT online_store, customers_id, trusted_rpc, min(report_date) AS valid_from, max(report_date) AS valid_to,
       region, brand_owner, brand, availability
FROM dated GROUP BY online_store, customers_id, trusted_rpc, region, brand_owner, brand, availability, island
