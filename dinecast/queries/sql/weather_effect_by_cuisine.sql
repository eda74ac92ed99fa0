-- Each cuisine's reviews per day in each kind of weather.
WITH kinds AS (
    SELECT
        cuisine,
        ['dry', 'light', 'heavy'][1 + has_precipitation + heavy_precipitation] AS rain,
        is_freezing,
        count(*) AS day_count,
        sum(review_count)::BIGINT AS review_count,
        avg(review_count) AS reviews_per_day
    FROM cuisine_days
    JOIN clean_weather ON weather_date = date
    GROUP BY ALL
)
SELECT kinds.*, kinds.reviews_per_day / nullif(fair.reviews_per_day, 0) AS lift
FROM kinds
LEFT JOIN kinds AS fair ON fair.cuisine = kinds.cuisine AND fair.rain = 'dry' AND fair.is_freezing = 0
