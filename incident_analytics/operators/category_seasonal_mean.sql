-- Mean of each translated category's month-of-year totals.
WITH facts AS (
  SELECT c.borough AS bairro,
         CASE WHEN t.source_label IS NOT NULL THEN t.target_label ELSE c.major_category END AS categoria_principal,
         c.month AS mes, c.value
  FROM crime_by_lsoa c
  LEFT JOIN (SELECT source_label, target_label FROM label_translations
             WHERE label_kind = 'categoria_principal') t
    ON c.major_category = t.source_label
  WHERE c.value > 0
),
m AS (SELECT categoria_principal, mes, SUM(value) AS total FROM facts GROUP BY categoria_principal, mes)
SELECT categoria_principal, AVG(CAST(total AS DOUBLE)) AS media_mensal
FROM m
GROUP BY categoria_principal
