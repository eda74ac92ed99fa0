-- Runs of days without weather; the days of one run have the same number of covered days before them.
WITH days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM cohort_reviews
), uncovered AS (
    SELECT date, count(weather_date) OVER (ORDER BY date) AS run
    FROM days
    LEFT JOIN clean_weather ON weather_date = date
    QUALIFY weather_date IS NULL
)
SELECT
    min(date) AS gap_start,
    max(date) AS gap_end,
    count(DISTINCT date)::INTEGER AS gap_days,
    count(review_id) AS reviews_affected,
    count(DISTINCT business_id) AS restaurants_affected
FROM uncovered
LEFT JOIN cohort_reviews USING (date)
GROUP BY run
