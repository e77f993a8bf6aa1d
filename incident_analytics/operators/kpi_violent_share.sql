-- Share of incidents in the violence-against-the-person category.
WITH s AS (
  SELECT SUM(CASE WHEN major_category IN ('Violence Against the Person') THEN value ELSE 0 END) AS violent,
         SUM(value) AS total
  FROM crime_by_lsoa WHERE value > 0
)
SELECT CAST(violent AS BIGINT) AS violent_total, CAST(total AS BIGINT) AS total_crimes,
       100.0 * CAST(violent AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) AS violent_share_pct
FROM s
