-- Reviews per business and ISO week, beside the previous active week.
WITH weeks AS (
    SELECT
        business_id, isoyear(date)::INTEGER AS year, week(date)::INTEGER AS week,
        date_trunc('week', date)::DATE AS week_start,
        count(*) AS weekly_review_count, count(DISTINCT date)::INTEGER AS active_days
    FROM distinct_reviews
    GROUP BY ALL
)
SELECT
    *,
    lag(weekly_review_count) OVER in_order AS prev_week_review_count,
    ((week_start - lag(week_start) OVER in_order) // 7)::INTEGER AS weeks_since_previous
FROM weeks
WINDOW in_order AS (PARTITION BY business_id ORDER BY week_start)
