-- Distinct reviews per business and day.
SELECT business_id, date, count(*) AS daily_review_count
FROM distinct_reviews
GROUP BY ALL
