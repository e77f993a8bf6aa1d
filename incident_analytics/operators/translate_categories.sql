-- Base rows with categories recoded on an exact dictionary match.
SELECT c.lsoa_code, c.borough,
       CASE WHEN t.source_label IS NOT NULL THEN t.target_label ELSE c.major_category END AS major_category,
       c.minor_category, c.value, c.year, c.month
FROM crime_by_lsoa c
LEFT JOIN (SELECT source_label, target_label FROM label_translations
           WHERE label_kind = 'categoria_principal') t
  ON c.major_category = t.source_label
