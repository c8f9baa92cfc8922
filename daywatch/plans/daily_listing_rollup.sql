-- Additive components per (day, region, store, customer, owner, availability); NaN counts as null.
WITH r AS (
    SELECT report_date, region, online_store, customers_id, brand_owner, availability, trusted_rpc,
           number_of_customer_reviews AS reviews,
           CASE WHEN isnan(normalised_ratings) THEN NULL ELSE normalised_ratings END AS rating,
           CASE WHEN isnan(change_on_last_period) THEN NULL ELSE change_on_last_period END AS change
    FROM product_hist
)
SELECT report_date, region, online_store, customers_id, brand_owner, availability,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(trusted_rpc) AS BIGINT) AS n_rpc,
       CAST(sum(reviews) AS BIGINT) AS reviews_sum, CAST(count(reviews) AS BIGINT) AS reviews_n,
       CAST(sum(rating) AS DOUBLE) AS rating_sum, CAST(count(rating) AS BIGINT) AS rating_n,
       CAST(sum(change) AS DOUBLE) AS change_sum, CAST(count(change) AS BIGINT) AS change_n
FROM r GROUP BY report_date, region, online_store, customers_id, brand_owner, availability
