-- Places 1 to 5 of every year.
WITH t AS (
  SELECT year AS ano, borough AS bairro, CAST(SUM(value) AS BIGINT) AS total_crimes
  FROM crime_by_lsoa WHERE value > 0
  GROUP BY year, borough
),
r AS (
  SELECT ano, CAST(ROW_NUMBER() OVER (PARTITION BY ano ORDER BY total_crimes DESC, bairro NULLS FIRST) AS BIGINT) AS posicao,
         bairro, total_crimes
  FROM t
)
SELECT ano, posicao, bairro, total_crimes FROM r WHERE posicao <= 5
