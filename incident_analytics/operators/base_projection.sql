-- Area code and borough of every base row.
SELECT lsoa_code, borough AS bairro FROM crime_by_lsoa
