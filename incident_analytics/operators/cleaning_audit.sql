-- One audit row of a cleaning run over the landed extract.
WITH kept AS (
  SELECT DISTINCT Ano AS ano, Mes AS mes, Bairro AS bairro,
         Categoria_Principal AS categoria_principal, Subcategoria AS subcategoria,
         Total_Crimes AS total_crimes, Qtd_Regioes_LSOA AS qtd_regioes_lsoa, Observacao AS observacao
  FROM monthly_extract
  WHERE COALESCE(Ano, Mes, Bairro, Categoria_Principal, Subcategoria, Total_Crimes, Qtd_Regioes_LSOA, Observacao) IS NOT NULL
),
nonempty AS (
  SELECT * FROM monthly_extract WHERE COALESCE(Ano, Mes, Bairro, Categoria_Principal, Subcategoria, Total_Crimes, Qtd_Regioes_LSOA, Observacao) IS NOT NULL
),
counts AS (
  SELECT COUNT(Ano) AS ano, COUNT(Mes) AS mes, COUNT(Bairro) AS bairro,
         COUNT(Categoria_Principal) AS categoria_principal, COUNT(Subcategoria) AS subcategoria,
         COUNT(Total_Crimes) AS total_crimes, COUNT(Qtd_Regioes_LSOA) AS qtd_regioes_lsoa,
         COUNT(Observacao) AS observacao
  FROM nonempty
),
removed AS (
  SELECT COALESCE(list(column_name ORDER BY column_name), []) AS removed_columns
  FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE n)
  WHERE n = 0
)
SELECT (SELECT COUNT(*) FROM monthly_extract) AS rows_landed,
       (SELECT COUNT(*) FROM nonempty) AS rows_after_empty_drop,
       (SELECT COUNT(*) FROM kept) AS rows_after_dedup,
       (SELECT COUNT(*) FROM nonempty) - (SELECT COUNT(*) FROM kept) AS duplicates_removed,
       CAST(8 AS BIGINT) AS columns_before,
       CAST(8 - len(removed_columns) AS BIGINT) AS columns_after,
       removed_columns
FROM removed
