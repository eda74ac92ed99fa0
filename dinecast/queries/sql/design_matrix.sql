-- The panel with its split and its season dummies.
SELECT
    business_id,
    CASE WHEN year < 2019 THEN 'train' WHEN year = 2019 THEN 'test' ELSE 'unused' END AS split,
    weekly_review_count, week, month, year, prev_week_review_count,
    COLUMNS('^moving_avg'),
    COLUMNS('^temp_|weather_code|precipitation|is_freezing|holiday'),
    COLUMNS('stars|total_review_count|nearby|^cuisine_'),
    (season = 'spring' AND season > min(season) OVER ())::INTEGER AS season_spring,
    (season = 'summer' AND season > min(season) OVER ())::INTEGER AS season_summer,
    (season = 'winter' AND season > min(season) OVER ())::INTEGER AS season_winter
FROM weekly_panel
