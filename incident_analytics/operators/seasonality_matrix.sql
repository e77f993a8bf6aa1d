-- Translated category by month of the year, summed over years; NULL where empty.
WITH facts AS (
  SELECT c.borough AS bairro,
         CASE WHEN t.source_label IS NOT NULL THEN t.target_label ELSE c.major_category END AS categoria_principal,
         c.month AS mes, c.value
  FROM crime_by_lsoa c
  LEFT JOIN (SELECT source_label, target_label FROM label_translations
             WHERE label_kind = 'categoria_principal') t
    ON c.major_category = t.source_label
  WHERE c.value > 0
)
SELECT categoria_principal,
       CAST(SUM(CASE WHEN mes = 1 THEN value END) AS BIGINT) AS m01,
       CAST(SUM(CASE WHEN mes = 2 THEN value END) AS BIGINT) AS m02,
       CAST(SUM(CASE WHEN mes = 3 THEN value END) AS BIGINT) AS m03,
       CAST(SUM(CASE WHEN mes = 4 THEN value END) AS BIGINT) AS m04,
       CAST(SUM(CASE WHEN mes = 5 THEN value END) AS BIGINT) AS m05,
       CAST(SUM(CASE WHEN mes = 6 THEN value END) AS BIGINT) AS m06,
       CAST(SUM(CASE WHEN mes = 7 THEN value END) AS BIGINT) AS m07,
       CAST(SUM(CASE WHEN mes = 8 THEN value END) AS BIGINT) AS m08,
       CAST(SUM(CASE WHEN mes = 9 THEN value END) AS BIGINT) AS m09,
       CAST(SUM(CASE WHEN mes = 10 THEN value END) AS BIGINT) AS m10,
       CAST(SUM(CASE WHEN mes = 11 THEN value END) AS BIGINT) AS m11,
       CAST(SUM(CASE WHEN mes = 12 THEN value END) AS BIGINT) AS m12
FROM facts
GROUP BY categoria_principal
