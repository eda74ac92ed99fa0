-- The cohort's weekly demand with its quiet weeks.
WITH mondays AS (
    SELECT business_id, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM cohort_weeks
    GROUP BY business_id
), weeks AS (
    SELECT business_id, week_start, coalesce(weekly_review_count, 0) AS weekly_review_count
    FROM mondays
    LEFT JOIN cohort_weeks USING (business_id, week_start)
)
SELECT
    *,
    lag(weekly_review_count) OVER in_order AS last_week_review_count,
    ((week_start - max(week_start) FILTER (weekly_review_count > 0) OVER in_order) // 7)::INTEGER AS quiet_weeks
FROM weeks
WINDOW in_order AS (PARTITION BY business_id ORDER BY week_start)
