-- The city's review records in the years under study, copies included.
SELECT *
FROM city_reviews
WHERE year(date) BETWEEN 2013 AND 2019
