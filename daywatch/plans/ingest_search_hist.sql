-- The loaded search history: every row once per occurrence, values unchanged; capture times in UTC.
SELECT report_date, market, online_store, customers_id, brand_owner, search_term, trusted_rpc, score,
       captured_at AT TIME ZONE 'UTC' AS captured_at
FROM search_hist
