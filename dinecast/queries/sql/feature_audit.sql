-- The sizes and coverage of the feature build.
SELECT
    (SELECT count(*) FROM cohort_restaurants) AS total_restaurants,
    (SELECT count(*) FROM cohort_reviews) AS total_reviews,
    (SELECT count(*) FROM cohort_demand) AS total_daily_demand_rows,
    count(*) AS total_feature_rows,
    count(DISTINCT business_id) AS restaurants_in_features,
    min(date) AS start_date,
    max(date) AS end_date,
    count(*) - count(temp_avg) AS rows_missing_weather,
    count(*) FILTER (is_holiday = 1) AS rows_with_holidays
FROM build_daily_features
