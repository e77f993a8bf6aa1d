-- Three busiest areas of each borough; ties to the code first.
WITH t AS (
  SELECT borough AS bairro, lsoa_code, CAST(SUM(value) AS BIGINT) AS total_crimes
  FROM crime_by_lsoa
  WHERE value > 0 AND lsoa_code IS NOT NULL
  GROUP BY borough, lsoa_code
),
r AS (
  SELECT bairro, CAST(ROW_NUMBER() OVER (PARTITION BY bairro ORDER BY total_crimes DESC, lsoa_code) AS BIGINT) AS posicao,
         lsoa_code, total_crimes
  FROM t
)
SELECT bairro, posicao, lsoa_code, total_crimes FROM r WHERE posicao <= 3
