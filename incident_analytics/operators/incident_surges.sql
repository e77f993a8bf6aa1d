-- Monthly totals above the mean of earlier years plus three times its root (plus 3 below 1).
WITH t AS (
  SELECT borough AS bairro, major_category AS categoria_principal, year AS ano, month AS mes,
         CAST(SUM(value) AS BIGINT) AS total_crimes
  FROM crime_by_lsoa WHERE value > 0
  GROUP BY ALL
),
m AS (SELECT DISTINCT ano, mes FROM t),
e AS (
  SELECT t.*,
         (SELECT COUNT(*) FROM m WHERE m.mes = t.mes AND m.ano < t.ano) AS years,
         (SELECT COALESCE(SUM(p.total_crimes), 0) FROM t p
          WHERE p.bairro IS NOT DISTINCT FROM t.bairro AND p.categoria_principal IS NOT DISTINCT FROM t.categoria_principal
            AND p.mes = t.mes AND p.ano < t.ano) AS earlier
  FROM t
),
x AS (SELECT *, CAST(earlier AS DOUBLE) / years AS expected_crimes FROM e WHERE years >= 3),
l AS (SELECT *, expected_crimes + CASE WHEN expected_crimes < 1 THEN 3 ELSE 3 * SQRT(expected_crimes) END AS limit_crimes FROM x)
SELECT bairro, categoria_principal, ano, mes, total_crimes, expected_crimes, limit_crimes
FROM l WHERE total_crimes > limit_crimes
