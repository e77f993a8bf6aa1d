-- How widely each offence subcategory is spread: the areas that recorded it from
-- :first_year to :last_year, the most incidents in one of them, and the different
-- rows that landed extracts have of it.  Labels found on either side are listed.
WITH areas AS (
  SELECT minor_category, lsoa_code, SUM(value) AS incidents
  FROM crime_by_lsoa
  WHERE value > 0 AND lsoa_code IS NOT NULL AND year BETWEEN :first_year AND :last_year
  GROUP BY minor_category, lsoa_code
),
base AS (
  SELECT minor_category AS label, COUNT(*) AS areas, MAX(incidents) AS most_in_one_area
  FROM areas
  GROUP BY minor_category
),
landed AS (
  SELECT Subcategoria AS label, COUNT(*) AS landed_rows
  FROM (SELECT DISTINCT * FROM monthly_extract)
  GROUP BY Subcategoria
),
both_sides AS (
  SELECT COALESCE(b.label, l.label) AS subcategoria, COALESCE(b.areas, 0) AS areas,
         COALESCE(b.most_in_one_area, 0) AS most_in_one_area, COALESCE(l.landed_rows, 0) AS landed_rows
  FROM base b FULL OUTER JOIN landed l ON b.label <=> l.label
)
SELECT s.subcategoria, t.target_label AS reporting_label, s.areas, s.most_in_one_area, s.landed_rows
FROM both_sides s
LEFT JOIN label_translations t ON t.label_kind = 'subcategoria' AND t.source_label = s.subcategoria
ORDER BY s.areas DESC, s.subcategoria NULLS FIRST
