-- Borough with the largest all-time total.
SELECT borough AS bairro, CAST(SUM(value) AS BIGINT) AS total_crimes
FROM crime_by_lsoa WHERE value > 0
GROUP BY borough
ORDER BY total_crimes DESC, bairro NULLS FIRST
LIMIT 1
