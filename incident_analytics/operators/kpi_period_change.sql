-- Percentage change from the first to the last year's total.
WITH by_year AS (SELECT year AS ano, SUM(value) AS total FROM crime_by_lsoa WHERE value > 0 GROUP BY year),
span AS (SELECT MIN(ano) AS first_year, MAX(ano) AS last_year FROM by_year),
change AS (
  SELECT span.first_year, span.last_year,
         CAST(f.total AS BIGINT) AS first_total, CAST(l.total AS BIGINT) AS last_total,
         100.0 * CAST(l.total - f.total AS DOUBLE) / NULLIF(CAST(f.total AS DOUBLE), 0) AS change_pct
  FROM span
  LEFT JOIN by_year f ON f.ano = span.first_year
  LEFT JOIN by_year l ON l.ano = span.last_year
)
SELECT first_year, last_year, first_total, last_total, change_pct FROM change
