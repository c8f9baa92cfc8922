-- Distinct products per customer beside those of everyone, per date, market, store and term.
WITH found AS (
    SELECT report_date, market, online_store, customers_id, trusted_rpc,
           lower(regexp_replace(regexp_replace(search_term, '^[\s\x{3000}]+|[\s\x{3000}]+$$', '', 'g'), '[\s\x{3000}]+', ' ', 'g')) AS term
    FROM search_hist WHERE online_store IS NOT NULL AND search_term IS NOT NULL AND trusted_rpc IS NOT NULL
), totals AS (
    SELECT report_date, market, online_store, term, count(DISTINCT trusted_rpc) AS n_total FROM found GROUP BY ALL
), mine AS (
    SELECT report_date, market, online_store, term, customers_id, count(DISTINCT trusted_rpc) AS n_products
    FROM found WHERE customers_id IS NOT NULL GROUP BY ALL
)
SELECT report_date, market, online_store, term, customers_id, n_products, n_total, n_products / n_total AS share
FROM mine JOIN totals USING (report_date, market, online_store, term)
