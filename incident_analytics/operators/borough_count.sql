-- Number of distinct borough names in the monthly data.
SELECT COUNT(DISTINCT borough) AS qtd_bairros
FROM crime_by_lsoa WHERE value > 0
