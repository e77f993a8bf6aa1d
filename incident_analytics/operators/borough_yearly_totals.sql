-- Incidents per borough and year.
SELECT borough AS bairro, year AS ano, CAST(SUM(value) AS BIGINT) AS total_crimes
FROM crime_by_lsoa WHERE value > 0
GROUP BY borough, year
