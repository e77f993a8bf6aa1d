-- Monthly series of every borough.
SELECT borough AS bairro, year AS ano, month AS mes, CAST(SUM(value) AS BIGINT) AS total_crimes
FROM crime_by_lsoa WHERE value > 0
GROUP BY borough, year, month
