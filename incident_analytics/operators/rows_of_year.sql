-- Base rows of 2016.
SELECT * FROM crime_by_lsoa WHERE year = 2016
