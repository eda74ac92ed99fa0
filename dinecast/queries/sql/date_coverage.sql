-- The first and last day of the city's reviews, the cohort's demand and the weather.
SELECT 'city_reviews' AS table_name, min(date) AS start_date, max(date) AS end_date FROM city_reviews
UNION ALL SELECT 'daily_demand', min(date), max(date) FROM cohort_demand
UNION ALL SELECT 'weather', min(weather_date), max(weather_date) FROM clean_weather
