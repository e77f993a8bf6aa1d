WITH kept AS (
  SELECT DISTINCT * FROM monthly_extract
  WHERE coalesce(Ano, Mes, Bairro, Categoria_Principal, Subcategoria, Total_Crimes, Qtd_Regioes_LSOA, Observacao) IS NOT NULL
), known AS (
  SELECT DISTINCT trim(borough, ' ') AS name FROM crime_by_lsoa WHERE borough IS NOT NULL
), checked AS (
  SELECT k.*,
         list_filter([
           CASE WHEN trim(Ano, E' \t\n\r\x0b\x0c') NOT SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?' OR Ano IS NULL
                  OR CAST(CAST(trim(Ano, E' \t\n\r\x0b\x0c') AS DOUBLE) AS DECIMAL(38, 6)) % 1 != 0 THEN 'Ano' END,
           CASE WHEN Bairro IS NULL OR trim(Bairro, ' ') NOT IN (SELECT name FROM known) THEN 'Bairro' END,
           CASE WHEN trim(Mes, E' \t\n\r\x0b\x0c') NOT SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?' OR Mes IS NULL
                  OR CAST(trim(Mes, E' \t\n\r\x0b\x0c') AS DOUBLE) NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12) THEN 'Mes' END,
           CASE WHEN trim(Qtd_Regioes_LSOA, E' \t\n\r\x0b\x0c') NOT SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?' OR Qtd_Regioes_LSOA IS NULL
                  OR CAST(CAST(trim(Qtd_Regioes_LSOA, E' \t\n\r\x0b\x0c') AS DOUBLE) AS DECIMAL(38, 6)) % 1 != 0 THEN 'Qtd_Regioes_LSOA' END,
           CASE WHEN trim(Total_Crimes, E' \t\n\r\x0b\x0c') NOT SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?' OR Total_Crimes IS NULL
                  OR CAST(CAST(trim(Total_Crimes, E' \t\n\r\x0b\x0c') AS DOUBLE) AS DECIMAL(38, 6)) % 1 != 0 THEN 'Total_Crimes' END
         ], lambda c: c IS NOT NULL) AS invalid_columns
  FROM kept k
)
SELECT * FROM checked WHERE len(invalid_columns) > 0
