-- Whole monthly series of the 2016 leader, all years.
WITH t AS (
  SELECT borough AS bairro, SUM(value) AS total
  FROM crime_by_lsoa WHERE value > 0 AND year = 2016
  GROUP BY borough
),
top AS (SELECT bairro FROM t ORDER BY total DESC, bairro NULLS FIRST LIMIT 1),
leader AS (
  SELECT CASE WHEN (SELECT COUNT(*) FROM t) = 0 THEN 'Westminster'
              ELSE (SELECT bairro FROM top) END AS bairro
),
series AS (
  SELECT year AS ano, month AS mes, CAST(SUM(value) AS BIGINT) AS total_crimes
  FROM crime_by_lsoa WHERE value > 0 AND borough = (SELECT bairro FROM leader)
  GROUP BY year, month
)
SELECT ano, mes, total_crimes FROM series ORDER BY ano, mes
