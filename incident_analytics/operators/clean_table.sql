-- The cleaned READY rows of the landed extract.
WITH kept AS (
  SELECT DISTINCT Ano AS ano, Mes AS mes, Bairro AS bairro,
         Categoria_Principal AS categoria_principal, Subcategoria AS subcategoria,
         Total_Crimes AS total_crimes, Qtd_Regioes_LSOA AS qtd_regioes_lsoa, Observacao AS observacao
  FROM monthly_extract
  WHERE COALESCE(Ano, Mes, Bairro, Categoria_Principal, Subcategoria, Total_Crimes, Qtd_Regioes_LSOA, Observacao) IS NOT NULL
),
cat AS (SELECT source_label, target_label FROM label_translations WHERE label_kind = 'categoria_principal'),
sub AS (SELECT source_label, target_label FROM label_translations WHERE label_kind = 'subcategoria'),
ready AS (
  SELECT CASE WHEN regexp_full_match(trim(k.ano), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(trim(k.ano) AS DOUBLE) AS BIGINT) END AS ano,
         CASE WHEN regexp_full_match(trim(k.mes), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(trim(k.mes) AS DOUBLE) AS BIGINT) END AS mes,
         k.bairro,
         CASE WHEN c.source_label IS NOT NULL THEN c.target_label ELSE k.categoria_principal END AS categoria_principal,
         CASE WHEN s.source_label IS NOT NULL THEN s.target_label ELSE k.subcategoria END AS subcategoria,
         CASE WHEN regexp_full_match(trim(k.total_crimes), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(trim(k.total_crimes) AS DOUBLE) AS BIGINT) END AS total_crimes,
         CASE WHEN regexp_full_match(trim(k.qtd_regioes_lsoa), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(trim(k.qtd_regioes_lsoa) AS DOUBLE) AS BIGINT) END AS qtd_regioes_lsoa
  FROM kept k
  LEFT JOIN cat c ON k.categoria_principal = c.source_label
  LEFT JOIN sub s ON k.subcategoria = s.source_label
)
SELECT * FROM ready
