-- Base rows that carry an area code.
SELECT * FROM crime_by_lsoa WHERE lsoa_code IS NOT NULL
