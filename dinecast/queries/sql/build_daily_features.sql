-- The 51 features of each cohort business-day.
WITH profiles AS (
    SELECT
        business_id, name AS restaurant_name, stars AS restaurant_stars, review_count AS total_review_count,
        latitude, longitude, flags.*, nearby_restaurant_count, avg_nearby_stars
    FROM cohort_restaurants
    JOIN category_flags AS flags USING (categories)
    JOIN cohort_competition USING (business_id)
), days AS (
    SELECT
        calendar_date AS date,
        COLUMNS(['temp_max', 'temp_avg', 'temp_min', 'weather_code', 'precipitation']),
        coalesce(COLUMNS(['has_precipitation', 'heavy_precipitation', 'is_freezing']), 0)
    FROM review_calendar
    LEFT JOIN clean_weather ON weather_date = calendar_date
)
SELECT
    business_id, date, daily_review_count,
    calendar.* EXCLUDE (calendar_date, season), season,
    history.* EXCLUDE (business_id, date, daily_review_count),
    days.* EXCLUDE (date),
    profiles.* EXCLUDE (business_id)
FROM cohort_history AS history
JOIN profiles USING (business_id)
JOIN days USING (date)
JOIN review_calendar AS calendar ON calendar_date = date
