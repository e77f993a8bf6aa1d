-- Subcategories recorded under more than one category, with rows per pairing.
WITH p AS (
  SELECT minor_category AS subcategoria, major_category AS categoria_principal, COUNT(*) AS row_count
  FROM crime_by_lsoa
  WHERE minor_category IS NOT NULL AND major_category IS NOT NULL
  GROUP BY minor_category, major_category
)
SELECT subcategoria, categoria_principal, row_count FROM p
WHERE subcategoria IN (SELECT subcategoria FROM p GROUP BY subcategoria HAVING COUNT(*) > 1)
