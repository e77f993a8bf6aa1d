-- Incidents per month over all boroughs.
SELECT year AS ano, month AS mes, CAST(SUM(value) AS BIGINT) AS total_crimes
FROM crime_by_lsoa WHERE value > 0
GROUP BY year, month
ORDER BY ano, mes
