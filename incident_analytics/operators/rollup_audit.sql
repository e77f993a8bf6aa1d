-- Rows and events before and after the monthly rollup.
WITH m AS (
  SELECT SUM(value) AS total
  FROM crime_by_lsoa WHERE value > 0
  GROUP BY year, month, borough, major_category, minor_category
),
s AS (
  SELECT (SELECT COUNT(*) FROM crime_by_lsoa) AS rows_in,
         (SELECT COUNT(*) FROM m) AS rows_out,
         (SELECT CAST(SUM(value) AS BIGINT) FROM crime_by_lsoa) AS events_in,
         (SELECT CAST(SUM(total) AS BIGINT) FROM m) AS events_out
)
SELECT rows_in, rows_out,
       100.0 * CAST(rows_in - rows_out AS DOUBLE) / NULLIF(CAST(rows_in AS DOUBLE), 0) AS reduction_pct,
       events_in, events_out,
       COALESCE(events_in = events_out, events_in IS NULL AND events_out IS NULL) AS events_kept
FROM s
