WITH keyed AS (
  SELECT *, lower(trim(translate(borough, '''’', ''), ' ')) AS b, lower(trim(translate(major_category, '''’', ''), ' ')) AS c,
         lower(trim(translate(minor_category, '''’', ''), ' ')) AS s, lower(trim(translate(lsoa_code, '''’', ''), ' ')) AS area
  FROM crime_by_lsoa
), spelled AS (
  SELECT kind, name, spelling, row_number() OVER (PARTITION BY kind, name ORDER BY count(*) DESC, spelling) AS place
  FROM (
    SELECT 'b' AS kind, b AS name, borough AS spelling FROM keyed UNION ALL
    SELECT 'c', c, major_category FROM keyed UNION ALL
    SELECT 's', s, minor_category FROM keyed
  ) WHERE spelling IS NOT NULL
  GROUP BY kind, name, spelling
), cells AS (
  SELECT year AS ano, month AS mes, b, c, s, CAST(sum(value) AS BIGINT) AS total_crimes, count(DISTINCT area) AS qtd_regioes_lsoa
  FROM keyed WHERE value > 0 GROUP BY ALL
)
SELECT ano, mes, x.spelling AS bairro, y.spelling AS categoria_principal, z.spelling AS subcategoria, total_crimes, qtd_regioes_lsoa
FROM cells
LEFT JOIN spelled x ON x.kind = 'b' AND x.place = 1 AND x.name = b
LEFT JOIN spelled y ON y.kind = 'c' AND y.place = 1 AND y.name = c
LEFT JOIN spelled z ON z.kind = 's' AND z.place = 1 AND z.name = s
