-- Each borough's part of the city's incidents in every month.
SELECT borough AS bairro, year AS ano, month AS mes,
       CAST(SUM(value) AS BIGINT) AS total_crimes,
       CAST(SUM(SUM(value)) OVER (PARTITION BY year, month) AS BIGINT) AS city_total,
       100.0 * CAST(SUM(value) AS DOUBLE) / CAST(SUM(SUM(value)) OVER (PARTITION BY year, month) AS DOUBLE) AS share_pct
FROM crime_by_lsoa
WHERE value > 0
GROUP BY borough, year, month
