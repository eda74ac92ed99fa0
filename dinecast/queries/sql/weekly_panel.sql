-- The weeks that lack no value.
SELECT *
FROM lag_weekly
WHERE COLUMNS(*) IS NOT NULL
