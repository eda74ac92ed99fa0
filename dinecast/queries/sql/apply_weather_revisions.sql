-- The cohort's demand on the days whose delivered weather isn't the archived one.
WITH revised AS (
    SELECT * EXCLUDE (city, state) FROM clean_delivered_weather WHERE city = 'Philadelphia' AND state = 'PA'
    EXCEPT
    SELECT * EXCLUDE (has_precipitation, heavy_precipitation, is_freezing) FROM clean_weather
)
SELECT
    * EXCLUDE (weather_date),
    (precipitation > 0)::INTEGER AS has_precipitation,
    (precipitation > 0.1)::INTEGER AS heavy_precipitation,
    (temp_avg < 32)::INTEGER AS is_freezing,
    if(date IN (SELECT weather_date FROM clean_weather), 'revised', 'filled') AS change
FROM cohort_demand
JOIN revised ON weather_date = date
