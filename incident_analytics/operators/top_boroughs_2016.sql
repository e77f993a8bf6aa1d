-- Five largest boroughs of 2016; ties to the name first, NULL first.
SELECT borough AS bairro, CAST(SUM(value) AS BIGINT) AS total_crimes
FROM crime_by_lsoa WHERE value > 0 AND year = 2016
GROUP BY borough
ORDER BY total_crimes DESC, bairro NULLS FIRST
LIMIT 5
