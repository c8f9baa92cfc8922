-- Listings present on both days counted by (yesterday's state, today's state); a day's state is its greatest value.
WITH s AS (
    SELECT report_date, region, online_store, trusted_rpc, max(availability) AS state
    FROM product_hist
    WHERE report_date IN (${as_of}, ${yday}) AND region IS NOT NULL AND online_store IS NOT NULL AND trusted_rpc IS NOT NULL
    GROUP BY report_date, region, online_store, trusted_rpc
)
SELECT t.region, t.online_store, y.state AS from_state, t.state AS to_state, CAST(count(*) AS BIGINT) AS n_listings
FROM s t JOIN s y
  ON t.report_date = ${as_of} AND y.report_date = ${yday}
 AND t.region = y.region AND t.online_store = y.online_store AND t.trusted_rpc = y.trusted_rpc
GROUP BY t.region, t.online_store, y.state, t.state
