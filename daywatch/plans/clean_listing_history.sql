-- One row per listing and date; every other column has its latest captured value that isn't null.
WITH usable AS (
    SELECT * REPLACE (
        lower(regexp_replace(availability, '^\s+|\s+$$', '', 'g')) AS availability,
        CASE WHEN NOT isnan(normalised_ratings) THEN normalised_ratings END AS normalised_ratings,
        CASE WHEN NOT isnan(change_on_last_period) THEN change_on_last_period END AS change_on_last_period)
    FROM product_hist
    WHERE online_store IS NOT NULL AND customers_id IS NOT NULL AND trusted_rpc IS NOT NULL
), stores AS (
    SELECT online_store, min(region) AS store_region FROM product_hist
    WHERE region IS NOT NULL AND online_store IS NOT NULL
    GROUP BY online_store HAVING count(DISTINCT region) = 1
), merged AS (
    SELECT report_date, online_store, customers_id, trusted_rpc,
        first(region ORDER BY captured_at DESC, region DESC) FILTER (region IS NOT NULL) AS region,
        first(brand_owner ORDER BY captured_at DESC, brand_owner DESC) FILTER (brand_owner IS NOT NULL) AS brand_owner,
        first(brand ORDER BY captured_at DESC, brand DESC) FILTER (brand IS NOT NULL) AS brand,
        first(availability ORDER BY captured_at DESC, availability DESC) FILTER (availability IS NOT NULL) AS availability,
        first(number_of_customer_reviews ORDER BY captured_at DESC, number_of_customer_reviews DESC)
            FILTER (number_of_customer_reviews IS NOT NULL) AS number_of_customer_reviews,
        first(normalised_ratings ORDER BY captured_at DESC, normalised_ratings DESC)
            FILTER (normalised_ratings IS NOT NULL) AS normalised_ratings,
        first(change_on_last_period ORDER BY captured_at DESC, change_on_last_period DESC)
            FILTER (change_on_last_period IS NOT NULL) AS change_on_last_period,
        max(captured_at) AS captured_at
    FROM usable GROUP BY ALL
)
SELECT report_date, coalesce(region, store_region) AS region, online_store, customers_id, brand_owner, brand, trusted_rpc,
       availability, number_of_customer_reviews, normalised_ratings, change_on_last_period, captured_at
FROM merged LEFT JOIN stores USING (online_store)
