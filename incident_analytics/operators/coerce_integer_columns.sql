-- The landed extract with year, month, count and area columns read as whole numbers.
SELECT CASE WHEN regexp_full_match(trim(Ano), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(trim(Ano) AS DOUBLE) AS BIGINT) END AS ano,
       CASE WHEN regexp_full_match(trim(Mes), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(trim(Mes) AS DOUBLE) AS BIGINT) END AS mes,
       Bairro AS bairro, Categoria_Principal AS categoria_principal, Subcategoria AS subcategoria,
       CASE WHEN regexp_full_match(trim(Total_Crimes), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(trim(Total_Crimes) AS DOUBLE) AS BIGINT) END AS total_crimes,
       CASE WHEN regexp_full_match(trim(Qtd_Regioes_LSOA), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(trim(Qtd_Regioes_LSOA) AS DOUBLE) AS BIGINT) END AS qtd_regioes_lsoa,
       Observacao AS observacao
FROM monthly_extract
