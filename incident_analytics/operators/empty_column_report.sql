-- Columns left without any value once empty rows are dropped.
WITH kept AS (
  SELECT * FROM monthly_extract WHERE COALESCE(Ano, Mes, Bairro, Categoria_Principal, Subcategoria, Total_Crimes, Qtd_Regioes_LSOA, Observacao) IS NOT NULL
),
counts AS (
  SELECT COUNT(Ano) AS ano, COUNT(Mes) AS mes, COUNT(Bairro) AS bairro,
         COUNT(Categoria_Principal) AS categoria_principal, COUNT(Subcategoria) AS subcategoria,
         COUNT(Total_Crimes) AS total_crimes, COUNT(Qtd_Regioes_LSOA) AS qtd_regioes_lsoa,
         COUNT(Observacao) AS observacao
  FROM kept
)
SELECT column_name FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE n)
WHERE n = 0
ORDER BY column_name
