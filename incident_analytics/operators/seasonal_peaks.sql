-- Three busiest months of every year.
WITH m AS (
  SELECT year AS ano, month AS mes, CAST(SUM(value) AS BIGINT) AS total_crimes
  FROM crime_by_lsoa WHERE value > 0
  GROUP BY year, month
),
r AS (
  SELECT ano, CAST(ROW_NUMBER() OVER (PARTITION BY ano ORDER BY total_crimes DESC, mes) AS BIGINT) AS posicao,
         mes, total_crimes
  FROM m
)
SELECT ano, posicao, mes, total_crimes FROM r WHERE posicao <= 3
