-- Monthly table: positive rows summed per year, month, borough and labels,
-- with the number of distinct non-NULL area codes in each cell.
SELECT year AS ano, month AS mes, borough AS bairro,
       major_category AS categoria_principal, minor_category AS subcategoria,
       CAST(SUM(value) AS BIGINT) AS total_crimes,
       COUNT(DISTINCT lsoa_code) AS qtd_regioes_lsoa
FROM crime_by_lsoa
WHERE value > 0
GROUP BY year, month, borough, major_category, minor_category
