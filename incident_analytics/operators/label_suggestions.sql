WITH found AS (
  SELECT 'categoria_principal' AS label_kind, major_category AS label FROM crime_by_lsoa UNION ALL
  SELECT 'subcategoria', minor_category FROM crime_by_lsoa UNION ALL
  SELECT 'categoria_principal', Categoria_Principal FROM monthly_extract UNION ALL
  SELECT 'subcategoria', Subcategoria FROM monthly_extract
), missed AS (
  SELECT label_kind, label, count(*) AS row_count FROM found f
  WHERE label IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM label_translations t WHERE t.label_kind = f.label_kind AND t.source_label = f.label)
  GROUP BY label_kind, label
), ranked AS (
  SELECT m.*, t.source_label AS suggested_label, t.target_label,
         levenshtein(lower(trim(m.label, ' ')), lower(trim(t.source_label, ' '))) AS distance, t.label_id
  FROM missed m LEFT JOIN label_translations t USING (label_kind)
)
SELECT label_kind, label, row_count, suggested_label, target_label, distance FROM ranked
QUALIFY row_number() OVER (PARTITION BY label_kind, label ORDER BY distance, label_id) = 1
