-- Incidents per year, oldest first.
SELECT year AS ano, CAST(SUM(value) AS BIGINT) AS total_crimes
FROM crime_by_lsoa WHERE value > 0
GROUP BY year
ORDER BY ano
