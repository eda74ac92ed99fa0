-- The cohort's daily demand with its history.
WITH recent AS (
    SELECT
        *,
        list(daily_review_count) OVER (
            PARTITION BY business_id ORDER BY date DESC ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING
        ) AS counts
    FROM cohort_demand
)
SELECT
    * EXCLUDE (counts),
    counts[1] AS previous_day_review_count,
    (2000 * list_sum(counts[:7]) // len(counts[:7]) + 1) // 2 / 1000 AS moving_avg_7_day,
    (2000 * list_sum(counts[:14]) // len(counts[:14]) + 1) // 2 / 1000 AS moving_avg_14_day,
    (2000 * list_sum(counts) // len(counts) + 1) // 2 / 1000 AS moving_avg_30_day
FROM recent
