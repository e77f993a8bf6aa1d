-- Each borough's busiest month; ties to the earliest.
WITH m AS (
  SELECT borough AS bairro, year AS ano, month AS mes, CAST(SUM(value) AS BIGINT) AS total_crimes
  FROM crime_by_lsoa WHERE value > 0
  GROUP BY borough, year, month
),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY bairro ORDER BY total_crimes DESC, ano, mes) AS rn
  FROM m
)
SELECT bairro, ano, mes, total_crimes FROM r WHERE rn = 1
