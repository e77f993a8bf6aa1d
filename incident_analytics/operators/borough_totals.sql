-- Incidents per borough, NULL borough its own group.
SELECT borough AS bairro, CAST(SUM(value) AS BIGINT) AS total_crimes
FROM crime_by_lsoa WHERE value > 0
GROUP BY borough
