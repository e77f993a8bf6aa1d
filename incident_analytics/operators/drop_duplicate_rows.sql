-- One copy of each group of fully equal rows, NULL equal to NULL.
SELECT DISTINCT * FROM monthly_extract
