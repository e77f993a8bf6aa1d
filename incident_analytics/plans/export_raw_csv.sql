-- RAW layer read back from CSV: the monthly table, empty strings as NULL.
WITH m AS (
  SELECT year AS ano, month AS mes, borough AS bairro,
         major_category AS categoria_principal, minor_category AS subcategoria,
         CAST(SUM(value) AS BIGINT) AS total_crimes,
         COUNT(DISTINCT lsoa_code) AS qtd_regioes_lsoa
  FROM crime_by_lsoa
  WHERE value > 0
  GROUP BY year, month, borough, major_category, minor_category
)
SELECT ano, mes, NULLIF(bairro, '') AS bairro, NULLIF(categoria_principal, '') AS categoria_principal,
       NULLIF(subcategoria, '') AS subcategoria, total_crimes, qtd_regioes_lsoa
FROM m
