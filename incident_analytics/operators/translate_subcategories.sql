-- Base rows with subcategories recoded on an exact dictionary match.
SELECT c.lsoa_code, c.borough, c.major_category,
       CASE WHEN t.source_label IS NOT NULL THEN t.target_label ELSE c.minor_category END AS minor_category,
       c.value, c.year, c.month
FROM crime_by_lsoa c
LEFT JOIN (SELECT source_label, target_label FROM label_translations
           WHERE label_kind = 'subcategoria') t
  ON c.minor_category = t.source_label
