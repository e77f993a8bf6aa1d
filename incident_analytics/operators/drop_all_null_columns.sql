-- The landed extract without its empty column (Observacao holds no value here).
SELECT Ano, Mes, Bairro, Categoria_Principal, Subcategoria, Total_Crimes, Qtd_Regioes_LSOA
FROM monthly_extract
