-- All-time top ten boroughs with their places.
WITH t AS (
  SELECT borough AS bairro, CAST(SUM(value) AS BIGINT) AS total_crimes
  FROM crime_by_lsoa WHERE value > 0
  GROUP BY borough
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_crimes DESC, bairro NULLS FIRST) AS BIGINT) AS posicao,
       bairro, total_crimes
FROM t
ORDER BY posicao
LIMIT 10
