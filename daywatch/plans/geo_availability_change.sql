-- Listing count per delivery area and exact availability value today vs yesterday; swing beyond 10 and 20 percent.
WITH d AS (
    SELECT report_date, region, area, availability, count(trusted_rpc) AS n
    FROM geo_hist
    WHERE report_date IN (${as_of}, ${yday})
      AND region IS NOT NULL AND area IS NOT NULL AND availability IS NOT NULL
    GROUP BY report_date, region, area, availability
), t AS (SELECT * FROM d WHERE report_date = ${as_of}),
   y AS (SELECT * FROM d WHERE report_date = ${yday}),
   j AS (
    SELECT coalesce(t.region, y.region) AS region,
           coalesce(t.area, y.area) AS area,
           coalesce(t.availability, y.availability) AS availability,
           CAST(coalesce(t.n, 0) AS BIGINT) AS tday,
           CAST(coalesce(y.n, 0) AS BIGINT) AS yday
    FROM t FULL OUTER JOIN y
      ON t.region = y.region AND t.area = y.area AND t.availability = y.availability
)
SELECT region, area, availability, tday, yday
FROM j
WHERE abs(tday - yday) > 10
  AND CASE WHEN yday = 0 THEN tday <> 0
           ELSE CAST(tday AS DOUBLE) / yday <= 0.8 OR CAST(tday AS DOUBLE) / yday >= 1.2 END
