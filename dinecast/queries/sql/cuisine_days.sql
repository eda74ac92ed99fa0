-- Each cuisine's reviews on every day of the years under study, 0 included.
WITH days AS (
    SELECT cuisine, unnest(generate_series(DATE '2013-01-01', DATE '2019-12-31', INTERVAL 1 DAY))::DATE AS date
    FROM cuisine_reviews
    GROUP BY cuisine
)
SELECT cuisine, date, count(business_id) AS review_count
FROM days
LEFT JOIN cuisine_reviews USING (cuisine, date)
GROUP BY ALL
