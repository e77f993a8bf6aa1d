-- Distinct borough names in the monthly data, binary order.
SELECT DISTINCT borough AS bairro
FROM crime_by_lsoa WHERE value > 0 AND borough IS NOT NULL
ORDER BY bairro
