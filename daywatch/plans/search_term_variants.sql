-- Terms per market whose spellings differ only in case or white space.
WITH t AS (
    SELECT market, search_term,
           lower(regexp_replace(regexp_replace(search_term, '^\s+|\s+$$', '', 'g'), '\s+', ' ', 'g')) AS canonical
    FROM search_hist WHERE market IS NOT NULL AND search_term IS NOT NULL
)
SELECT market, canonical, CAST(count(DISTINCT search_term) AS BIGINT) AS n_variants, CAST(count(*) AS BIGINT) AS n_rows
FROM t GROUP BY market, canonical HAVING count(DISTINCT search_term) > 1
