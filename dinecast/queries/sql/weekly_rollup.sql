-- The daily features summarised per business and ISO week.
WITH days AS (
    SELECT
        * REPLACE (isoyear(date)::INTEGER AS year),
        week(date)::INTEGER AS week,
        count(*) OVER (PARTITION BY business_id, yearweek(date), season) AS season_days,
        count(weather_code) OVER (PARTITION BY business_id, yearweek(date), weather_code) AS code_days
    FROM build_daily_features
)
SELECT
    business_id, year, week,
    sum(daily_review_count)::BIGINT AS weekly_review_count,
    first(month ORDER BY date) AS month,
    first(season ORDER BY season_days DESC, season) AS season,
    max(temp_max) AS temp_max,
    avg(temp_avg) AS temp_avg,
    min(temp_min) AS temp_min,
    first(weather_code ORDER BY code_days DESC, weather_code) AS weather_code,
    coalesce(sum(precipitation), 0) AS precipitation,
    max(COLUMNS(['has_precipitation', 'heavy_precipitation', 'is_freezing'])),
    max(is_holiday) AS is_holiday,
    sum(is_holiday)::BIGINT AS num_holiday_days,
    avg(COLUMNS(['moving_avg_14_day', 'moving_avg_30_day'])),
    any_value(COLUMNS(['restaurant_stars', 'total_review_count', 'nearby_restaurant_count', 'avg_nearby_stars'])),
    any_value(COLUMNS('^cuisine_'))
FROM days
GROUP BY business_id, year, week
