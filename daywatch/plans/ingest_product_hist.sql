-- The loaded listing history: every row once per occurrence, NaN ratings and price changes as null;
-- capture times as UTC wall-clock timestamps.
SELECT report_date, region, online_store, customers_id, brand_owner, brand, trusted_rpc, availability,
       number_of_customer_reviews,
       CASE WHEN isnan(normalised_ratings) THEN NULL ELSE normalised_ratings END AS normalised_ratings,
       CASE WHEN isnan(change_on_last_period) THEN NULL ELSE change_on_last_period END AS change_on_last_period,
       captured_at AT TIME ZONE 'UTC' AS captured_at
FROM product_hist
