-- Each city's weather beside its restaurants' reviews of that day.
WITH placed AS (
    SELECT city, state, date AS weather_date, business_id
    FROM distinct_reviews
    JOIN distinct_restaurants USING (business_id)
)
SELECT
    city, state, weather_date AS date, temp_avg, precipitation,
    count(business_id) AS review_count, count(DISTINCT business_id) AS restaurant_count
FROM clean_delivered_weather
LEFT JOIN placed USING (city, state, weather_date)
GROUP BY ALL
