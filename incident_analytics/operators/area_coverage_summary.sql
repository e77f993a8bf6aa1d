-- Borough groups, summed area counts and their mean.
WITH areas AS (
  SELECT borough AS bairro, COUNT(DISTINCT lsoa_code) AS n
  FROM crime_by_lsoa
  WHERE lsoa_code IS NOT NULL
  GROUP BY borough
)
SELECT COUNT(*) AS qtd_bairros, CAST(SUM(n) AS BIGINT) AS total_lsoas, AVG(n) AS media_lsoas FROM areas
