-- Each restaurant's weeks by the first value that they lack.
WITH fates AS (
    SELECT
        business_id,
        weekly_review_count,
        CASE
            WHEN prev_week_review_count IS NULL THEN 'first'
            WHEN avg_nearby_stars IS NULL THEN 'neighbor'
            WHEN restaurant_stars IS NULL OR total_review_count IS NULL THEN 'profile'
            WHEN temp_max IS NULL OR temp_avg IS NULL OR temp_min IS NULL OR weather_code IS NULL THEN 'weather'
            ELSE 'kept'
        END AS fate
    FROM lag_weekly
)
SELECT
    business_id,
    count(*) AS total_weeks,
    count(*) FILTER (fate = 'first') AS first_weeks,
    count(*) FILTER (fate = 'neighbor') AS no_neighbor_weeks,
    count(*) FILTER (fate = 'profile') AS no_profile_weeks,
    count(*) FILTER (fate = 'weather') AS no_weather_weeks,
    count(*) FILTER (fate = 'kept') AS kept_weeks,
    sum(weekly_review_count) FILTER (fate <> 'kept')::BIGINT AS lost_reviews
FROM fates
GROUP BY business_id
