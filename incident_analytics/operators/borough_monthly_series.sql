-- Monthly series of one borough, matched exactly, in time order.
SELECT year AS ano, month AS mes, CAST(SUM(value) AS BIGINT) AS total_crimes
FROM crime_by_lsoa WHERE value > 0 AND borough = 'St Aldric''s Vale'
GROUP BY year, month
ORDER BY ano, mes
