-- Rows without a region per day and store, with the store's known regions and the single one when unique.
WITH known AS (
    SELECT online_store, list_sort(list(DISTINCT region)) AS known_regions
    FROM product_hist WHERE region IS NOT NULL AND online_store IS NOT NULL
    GROUP BY online_store
), missing AS (
    SELECT report_date, online_store, count(*) AS n_rows
    FROM product_hist WHERE region IS NULL AND online_store IS NOT NULL
    GROUP BY report_date, online_store
)
SELECT m.report_date, m.online_store, CAST(m.n_rows AS BIGINT) AS n_rows,
       coalesce(k.known_regions, CAST([] AS VARCHAR[])) AS known_regions,
       CASE WHEN len(coalesce(k.known_regions, CAST([] AS VARCHAR[]))) = 1 THEN k.known_regions[1] END AS inferred_region
FROM missing m LEFT JOIN known k ON m.online_store = k.online_store
