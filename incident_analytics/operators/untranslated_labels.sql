-- Landed labels that the dictionary does not translate, with their row counts.
SELECT 'categoria_principal' AS label_kind, Categoria_Principal AS label, COUNT(*) AS row_count
FROM monthly_extract
WHERE Categoria_Principal IS NOT NULL
  AND Categoria_Principal NOT IN (SELECT source_label FROM label_translations
                                  WHERE label_kind = 'categoria_principal')
GROUP BY Categoria_Principal
UNION ALL
SELECT 'subcategoria' AS label_kind, Subcategoria AS label, COUNT(*) AS row_count
FROM monthly_extract
WHERE Subcategoria IS NOT NULL
  AND Subcategoria NOT IN (SELECT source_label FROM label_translations
                           WHERE label_kind = 'subcategoria')
GROUP BY Subcategoria
