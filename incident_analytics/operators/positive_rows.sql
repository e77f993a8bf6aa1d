-- Base rows with at least one incident.
SELECT * FROM crime_by_lsoa WHERE value > 0
