-- Base rows of one borough, matched exactly.
SELECT * FROM crime_by_lsoa WHERE borough = 'St Aldric''s Vale'
