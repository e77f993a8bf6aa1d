-- Yearly totals per reporting category: base table against the cleaned landed extract.
WITH kept AS (
  SELECT DISTINCT * FROM monthly_extract
  WHERE COALESCE(Ano, Mes, Bairro, Categoria_Principal, Subcategoria, Total_Crimes, Qtd_Regioes_LSOA, Observacao) IS NOT NULL
),
cat AS (SELECT source_label, target_label FROM label_translations WHERE label_kind = 'categoria_principal'),
landed AS (
  SELECT CASE WHEN regexp_full_match(trim(k.Ano), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(trim(k.Ano) AS DOUBLE) AS BIGINT) END AS ano,
         CASE WHEN c.source_label IS NOT NULL THEN c.target_label ELSE k.Categoria_Principal END AS categoria_principal,
         SUM(CASE WHEN regexp_full_match(trim(k.Total_Crimes), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(trim(k.Total_Crimes) AS DOUBLE) AS BIGINT) END) AS landed_total
  FROM kept k LEFT JOIN cat c ON k.Categoria_Principal = c.source_label
  GROUP BY 1, 2
),
base AS (
  SELECT b.year AS ano,
         CASE WHEN c.source_label IS NOT NULL THEN c.target_label ELSE b.major_category END AS categoria_principal,
         SUM(b.value) AS base_total
  FROM crime_by_lsoa b LEFT JOIN cat c ON b.major_category = c.source_label
  WHERE b.value > 0
  GROUP BY 1, 2
)
SELECT COALESCE(b.ano, l.ano) AS ano,
       COALESCE(b.categoria_principal, l.categoria_principal) AS categoria_principal,
       CAST(b.base_total AS BIGINT) AS base_total,
       CAST(l.landed_total AS BIGINT) AS landed_total,
       CAST(l.landed_total - b.base_total AS BIGINT) AS difference
FROM base b
FULL OUTER JOIN landed l
  ON b.ano IS NOT DISTINCT FROM l.ano
 AND b.categoria_principal IS NOT DISTINCT FROM l.categoria_principal
