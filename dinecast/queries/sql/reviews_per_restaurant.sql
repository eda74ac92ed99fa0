-- The number of studied reviews of each restaurant.
SELECT business_id, count(*) AS review_count
FROM studied_reviews
GROUP BY business_id
