-- Distinct area codes per borough from the base table, largest first.
WITH areas AS (
  SELECT borough AS bairro, COUNT(DISTINCT lsoa_code) AS n
  FROM crime_by_lsoa
  WHERE lsoa_code IS NOT NULL
  GROUP BY borough
)
SELECT bairro, n AS total_lsoas_unicos FROM areas
ORDER BY n DESC, bairro NULLS FIRST
