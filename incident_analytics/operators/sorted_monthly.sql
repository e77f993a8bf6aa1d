-- Monthly table in key order, NULL first.
SELECT year AS ano, month AS mes, borough AS bairro,
       major_category AS categoria_principal, minor_category AS subcategoria,
       CAST(SUM(value) AS BIGINT) AS total_crimes,
       COUNT(DISTINCT lsoa_code) AS qtd_regioes_lsoa
FROM crime_by_lsoa
WHERE value > 0
GROUP BY year, month, borough, major_category, minor_category
ORDER BY ano NULLS FIRST, mes NULLS FIRST, bairro NULLS FIRST,
         categoria_principal NULLS FIRST, subcategoria NULLS FIRST
