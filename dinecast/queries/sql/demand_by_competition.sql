-- Reviews per cohort restaurant, by crowding and standing.
WITH totals AS (SELECT business_id, count(*) AS total FROM cohort_reviews GROUP BY business_id)
SELECT
    CASE
        WHEN nearby_restaurant_count = 0 THEN '0'
        WHEN nearby_restaurant_count < 5 THEN '1-4'
        WHEN nearby_restaurant_count < 20 THEN '5-19'
        WHEN nearby_restaurant_count < 50 THEN '20-49'
        ELSE '50+'
    END AS crowding,
    coalesce(['below', 'equal', 'above'][sign(stars - avg_nearby_stars) + 2], 'unknown') AS standing,
    count(*) AS restaurant_count,
    sum(total)::BIGINT AS review_count,
    avg(total) AS mean_reviews,
    median(total) AS median_reviews
FROM cohort_restaurants
JOIN cohort_competition USING (business_id)
JOIN totals USING (business_id)
GROUP BY ALL
