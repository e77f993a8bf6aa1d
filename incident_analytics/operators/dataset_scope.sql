-- Year range, distinct boroughs and distinct areas of the base table.
SELECT MIN(year) AS first_year, MAX(year) AS last_year,
       COUNT(DISTINCT borough) AS boroughs, COUNT(DISTINCT lsoa_code) AS lsoas
FROM crime_by_lsoa
