-- Boroughs with the most and the fewest distinct areas, ties to the name first.
WITH areas AS (
  SELECT borough AS bairro, COUNT(DISTINCT lsoa_code) AS n
  FROM crime_by_lsoa
  WHERE lsoa_code IS NOT NULL
  GROUP BY borough
),
named AS (SELECT * FROM areas WHERE bairro IS NOT NULL),
most AS (SELECT bairro, n FROM named ORDER BY n DESC, bairro LIMIT 1),
fewest AS (SELECT bairro, n FROM named ORDER BY n, bairro LIMIT 1)
SELECT (SELECT bairro FROM most) AS most_bairro, (SELECT n FROM most) AS most_lsoas,
       (SELECT bairro FROM fewest) AS fewest_bairro, (SELECT n FROM fewest) AS fewest_lsoas
