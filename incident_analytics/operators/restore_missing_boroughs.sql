WITH usual AS (
  SELECT area, borough FROM (
    SELECT upper(trim(lsoa_code, ' ')) AS area, borough,
           row_number() OVER (PARTITION BY upper(trim(lsoa_code, ' ')) ORDER BY count(*) DESC, borough) AS place
    FROM crime_by_lsoa WHERE borough IS NOT NULL AND lsoa_code IS NOT NULL
    GROUP BY upper(trim(lsoa_code, ' ')), borough
  ) WHERE place = 1
)
SELECT c.lsoa_code, coalesce(c.borough, u.borough) AS borough, c.major_category, c.minor_category, c.value, c.year, c.month
FROM crime_by_lsoa c LEFT JOIN usual u ON u.area = upper(trim(c.lsoa_code, ' '))
