-- Each borough's yearly total, the previous year's with rows, and the change.
WITH y AS (
  SELECT borough AS bairro, year AS ano, CAST(SUM(value) AS BIGINT) AS total_crimes
  FROM crime_by_lsoa WHERE value > 0
  GROUP BY borough, year
),
l AS (
  SELECT bairro, ano, total_crimes,
         LAG(ano) OVER (PARTITION BY bairro ORDER BY ano) AS previous_ano,
         LAG(total_crimes) OVER (PARTITION BY bairro ORDER BY ano) AS previous_total
  FROM y
)
SELECT bairro, ano, total_crimes, previous_ano, previous_total,
       100.0 * CAST(total_crimes - previous_total AS DOUBLE) / NULLIF(CAST(previous_total AS DOUBLE), 0) AS change_pct
FROM l
