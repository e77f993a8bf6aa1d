-- The four headline cards in one row.
WITH by_year AS (SELECT year AS ano, SUM(value) AS total FROM crime_by_lsoa WHERE value > 0 GROUP BY year),
span AS (SELECT MIN(ano) AS first_year, MAX(ano) AS last_year FROM by_year),
change AS (
  SELECT span.first_year, span.last_year,
         CAST(f.total AS BIGINT) AS first_total, CAST(l.total AS BIGINT) AS last_total,
         100.0 * CAST(l.total - f.total AS DOUBLE) / NULLIF(CAST(f.total AS DOUBLE), 0) AS change_pct
  FROM span
  LEFT JOIN by_year f ON f.ano = span.first_year
  LEFT JOIN by_year l ON l.ano = span.last_year
),
totals AS (
  SELECT SUM(value) AS total,
         SUM(CASE WHEN major_category = 'Violence Against the Person' THEN value ELSE 0 END) AS violent
  FROM crime_by_lsoa WHERE value > 0
),
critical AS (
  SELECT borough AS bairro, SUM(value) AS total
  FROM crime_by_lsoa WHERE value > 0
  GROUP BY borough
  ORDER BY total DESC, bairro NULLS FIRST
  LIMIT 1
)
SELECT CAST((SELECT total FROM totals) AS BIGINT) AS total_crimes,
       (SELECT change_pct FROM change) AS change_pct,
       100.0 * CAST((SELECT violent FROM totals) AS DOUBLE) / NULLIF(CAST((SELECT total FROM totals) AS DOUBLE), 0) AS violent_share_pct,
       (SELECT bairro FROM critical) AS critical_bairro,
       CAST((SELECT total FROM critical) AS BIGINT) AS critical_total
