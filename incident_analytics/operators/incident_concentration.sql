-- Per borough and year, the fewest areas that together hold half of the incidents.
WITH a AS (
  SELECT borough AS bairro, year AS ano, UPPER(TRIM(lsoa_code)) AS code,
         SUM(CASE WHEN value > 0 THEN value ELSE 0 END) AS crimes
  FROM crime_by_lsoa WHERE lsoa_code IS NOT NULL
  GROUP BY ALL
),
r AS (
  SELECT bairro, ano,
         COUNT(*) OVER g AS total_lsoas,
         SUM(crimes) OVER g AS total_crimes,
         ROW_NUMBER() OVER o AS place,
         SUM(crimes) OVER (o ROWS UNBOUNDED PRECEDING) AS held
  FROM a
  WINDOW g AS (PARTITION BY bairro, ano), o AS (PARTITION BY bairro, ano ORDER BY crimes DESC, code)
)
SELECT bairro, ano, total_lsoas, CAST(total_crimes AS BIGINT) AS total_crimes,
       MIN(place) AS lsoas_half, 100.0 * CAST(MIN(place) AS DOUBLE) / total_lsoas AS half_pct
FROM r WHERE total_crimes > 0 AND 2 * held >= total_crimes
GROUP BY bairro, ano, total_lsoas, total_crimes
