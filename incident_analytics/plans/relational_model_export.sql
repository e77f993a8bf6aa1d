WITH named AS (
  SELECT b.year AS ano, b.month AS mes, b.borough AS bairro,
         CASE WHEN c.source_label IS NOT NULL THEN c.target_label ELSE b.major_category END AS categoria_principal,
         CASE WHEN s.source_label IS NOT NULL THEN s.target_label ELSE b.minor_category END AS subcategoria,
         b.value, b.lsoa_code
  FROM crime_by_lsoa b
  LEFT JOIN label_translations c ON c.label_kind = 'categoria_principal' AND c.source_label = b.major_category
  LEFT JOIN label_translations s ON s.label_kind = 'subcategoria' AND s.source_label = b.minor_category
  WHERE b.value > 0
), cells AS (
  SELECT ano, mes, bairro, categoria_principal, subcategoria,
         CAST(sum(value) AS BIGINT) AS total_crimes, count(DISTINCT lsoa_code) AS qtd_regioes_lsoa
  FROM named GROUP BY ALL
)
SELECT dense_rank() OVER (ORDER BY ano, mes) AS id_periodo,
       dense_rank() OVER (ORDER BY bairro NULLS FIRST) AS id_bairro,
       dense_rank() OVER (ORDER BY categoria_principal NULLS FIRST, subcategoria NULLS FIRST) AS id_ofensa,
       ano, mes, bairro, categoria_principal, subcategoria, total_crimes, qtd_regioes_lsoa
FROM cells
