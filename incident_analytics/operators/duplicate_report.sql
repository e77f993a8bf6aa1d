-- Rows before and after duplicate removal, once empty rows are gone.
WITH kept AS (
  SELECT * FROM monthly_extract WHERE COALESCE(Ano, Mes, Bairro, Categoria_Principal, Subcategoria, Total_Crimes, Qtd_Regioes_LSOA, Observacao) IS NOT NULL
),
c AS (
  SELECT (SELECT COUNT(*) FROM kept) AS rows_before,
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM kept)) AS rows_after
)
SELECT rows_before, rows_after, rows_before - rows_after AS duplicates_removed FROM c
