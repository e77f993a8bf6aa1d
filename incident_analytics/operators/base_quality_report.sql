-- Value and key profile of the base table, with the number of repeated rows.
SELECT COUNT(*) AS rows_total,
       COUNT(*) FILTER (WHERE value > 0) AS positive_rows,
       COUNT(*) FILTER (WHERE value = 0) AS zero_rows,
       COUNT(*) FILTER (WHERE value < 0) AS negative_rows,
       COUNT(*) FILTER (WHERE value IS NULL) AS null_value_rows,
       COUNT(*) FILTER (WHERE lsoa_code IS NULL) AS null_code_rows,
       COUNT(*) FILTER (WHERE borough IS NULL) AS null_borough_rows,
       COUNT(*) FILTER (WHERE major_category IS NULL) AS null_category_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM crime_by_lsoa)) AS repeated_rows
FROM crime_by_lsoa
