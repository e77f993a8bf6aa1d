-- The landed extract without rows whose every field is NULL.
SELECT * FROM monthly_extract
WHERE COALESCE(Ano, Mes, Bairro, Categoria_Principal, Subcategoria, Total_Crimes, Qtd_Regioes_LSOA, Observacao) IS NOT NULL
