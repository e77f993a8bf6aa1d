-- The landed extract under snake-case names; rows untouched.
SELECT Ano AS ano, Mes AS mes, Bairro AS bairro, Categoria_Principal AS categoria_principal,
       Subcategoria AS subcategoria, Total_Crimes AS total_crimes,
       Qtd_Regioes_LSOA AS qtd_regioes_lsoa, Observacao AS observacao
FROM monthly_extract
