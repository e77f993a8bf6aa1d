-- The 2016 leader, or Westminster when 2016 has no rows.
WITH t AS (
  SELECT borough AS bairro, SUM(value) AS total
  FROM crime_by_lsoa WHERE value > 0 AND year = 2016
  GROUP BY borough
),
top AS (SELECT bairro FROM t ORDER BY total DESC, bairro NULLS FIRST LIMIT 1),
leader AS (
  SELECT CASE WHEN (SELECT COUNT(*) FROM t) = 0 THEN 'Westminster'
              ELSE (SELECT bairro FROM top) END AS bairro
)
SELECT bairro FROM leader
