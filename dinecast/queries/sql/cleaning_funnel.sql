-- The rows left after each cleaning step.
SELECT 1 AS position, 'businesses' AS stage, count(*) AS row_count FROM businesses
UNION ALL SELECT 2, 'restaurants', count(*) FROM businesses WHERE contains(categories, 'Restaurants')
UNION ALL SELECT 3, 'city_restaurants', count(*) FROM city_listings
UNION ALL SELECT 4, 'reviews', count(*) FROM reviews
UNION ALL SELECT 5, 'city_reviews', count(*) FROM city_reviews
UNION ALL SELECT 6, 'in_years', count(*) FROM reviews_in_years
UNION ALL SELECT 7, 'duplicates_removed', count(*) - count(DISTINCT review_id) FROM reviews_in_years
UNION ALL SELECT 8, 'active_restaurants', count(*) FROM cohort_restaurants
UNION ALL SELECT 9, 'active_reviews', count(*) FROM cohort_reviews
UNION ALL SELECT 10, 'daily_demand', count(*) FROM cohort_demand
UNION ALL SELECT 11, 'weather_rows', count(*) FROM weather_days
UNION ALL SELECT 12, 'weather_clean', count(*) FROM clean_weather
