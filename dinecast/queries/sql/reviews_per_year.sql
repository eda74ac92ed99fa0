-- The city's review records per calendar year.
SELECT year(date)::INTEGER AS year, count(*) AS review_rows, min(date) AS start_date, max(date) AS end_date
FROM city_reviews
GROUP BY ALL
