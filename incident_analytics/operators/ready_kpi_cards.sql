-- Headline cards over the cleaned READY table.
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
),
by_year AS (SELECT ano, SUM(total_crimes) AS total FROM ready WHERE ano IS NOT NULL GROUP BY ano),
span AS (SELECT MIN(ano) AS first_year, MAX(ano) AS last_year FROM by_year),
change AS (
  SELECT 100.0 * CAST(l.total - f.total AS DOUBLE) / NULLIF(CAST(f.total AS DOUBLE), 0) AS change_pct
  FROM span
  LEFT JOIN by_year f ON f.ano = span.first_year
  LEFT JOIN by_year l ON l.ano = span.last_year
),
totals AS (
  SELECT SUM(total_crimes) AS total,
         SUM(CASE WHEN categoria_principal = 'Violencia_Pessoa' THEN total_crimes ELSE 0 END) AS violent
  FROM ready
),
boroughs AS (SELECT bairro, SUM(total_crimes) AS total FROM ready GROUP BY bairro),
critical AS (SELECT bairro, total FROM boroughs ORDER BY total DESC NULLS LAST, bairro NULLS FIRST LIMIT 1)
SELECT CAST((SELECT total FROM totals) AS BIGINT) AS total_crimes,
       (SELECT change_pct FROM change) AS change_pct,
       100.0 * CAST((SELECT violent FROM totals) AS DOUBLE) / NULLIF(CAST((SELECT total FROM totals) AS DOUBLE), 0) AS violent_share_pct,
       (SELECT bairro FROM critical) AS critical_bairro,
       CAST((SELECT total FROM critical) AS BIGINT) AS critical_total
