-- Products found by search whose store has no listing of them that day, or only void ones.
SELECT s.report_date, s.online_store, s.trusted_rpc,
       CASE WHEN bool_or(p.report_date IS NOT NULL) THEN 'void' ELSE 'missing' END AS problem,
       count(DISTINCT s.search_term) AS n_terms, max(s.score) AS max_score
FROM search_hist s
LEFT JOIN product_hist p
       ON p.report_date = s.report_date AND p.online_store = s.online_store AND p.trusted_rpc = s.trusted_rpc
WHERE s.online_store IS NOT NULL AND s.trusted_rpc IS NOT NULL
GROUP BY s.report_date, s.online_store, s.trusted_rpc
HAVING NOT bool_or(p.report_date IS NOT NULL)
    OR (coalesce(bool_or(p.availability = 'void'), false) AND NOT coalesce(bool_or(p.availability <> 'void'), false))
