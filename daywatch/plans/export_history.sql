-- Search history rows of existing customers over the whole loaded span, columns in table order;
-- capture times in UTC.
SELECT report_date, market, online_store, customers_id, brand_owner, search_term, trusted_rpc, score,
       captured_at AT TIME ZONE 'UTC' AS captured_at
FROM search_hist
WHERE customers_id IN (SELECT id FROM customers WHERE id IS NOT NULL)
