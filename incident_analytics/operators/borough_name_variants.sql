-- Borough spellings sharing a trimmed, lower-cased, apostrophe-free key with another spelling.
WITH s AS (
  SELECT lower(regexp_replace(trim(borough), '[''’]', '', 'g')) AS name_key, borough AS bairro, COUNT(*) AS row_count
  FROM crime_by_lsoa
  WHERE borough IS NOT NULL
  GROUP BY borough
)
SELECT name_key, bairro, row_count FROM s
WHERE name_key IN (SELECT name_key FROM s GROUP BY name_key HAVING COUNT(*) > 1)
