-- Exact availability values per day with their lower-cased, outer-trimmed form and row count.
SELECT report_date, availability,
       lower(regexp_replace(availability, '^\s+|\s+$$', '', 'g')) AS canonical,
       CAST(count(*) AS BIGINT) AS n_rows
FROM product_hist GROUP BY report_date, availability
