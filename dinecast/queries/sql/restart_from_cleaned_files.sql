-- The size of each table after one undisturbed feature build.
SELECT table_name, row_count, row_count AS distinct_keys
FROM (
    SELECT unnest(['restaurants', 'competition']) AS table_name, count(*) AS row_count FROM cohort_restaurants
    UNION ALL SELECT unnest(['daily_demand', 'features']), count(*) FROM cohort_demand
    UNION ALL SELECT 'calendar', count(DISTINCT date) FROM cohort_demand
    UNION ALL SELECT 'reviews', count(*) FROM cohort_reviews
    UNION ALL SELECT 'weather', count(*) FROM clean_weather
)
