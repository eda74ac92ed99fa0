-- The cohort's demand with its restaurant's profile and cuisines.
SELECT
    business_id, date, daily_review_count,
    COLUMNS('^(restaurant_|total_review_count|latitude|longitude|categories|cuisine_)')
FROM build_daily_features
