-- Lowest and highest monthly total.
WITH m AS (SELECT SUM(value) AS total FROM crime_by_lsoa WHERE value > 0 GROUP BY year, month)
SELECT CAST(MIN(total) AS BIGINT) AS min_total, CAST(MAX(total) AS BIGINT) AS max_total FROM m
