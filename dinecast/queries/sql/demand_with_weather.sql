-- The cohort's demand with its weather features.
SELECT business_id, date, daily_review_count, COLUMNS('^temp_|weather_code|precipitation|is_freezing')
FROM build_daily_features
