-- Grand total of incidents.
SELECT CAST(SUM(value) AS BIGINT) AS total_crimes FROM crime_by_lsoa WHERE value > 0
