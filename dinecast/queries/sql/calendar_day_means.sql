-- Daily demand with its means over calendar spans.
WITH pairs AS (
    SELECT today.*, today.date - earlier.date AS days_ago, earlier.daily_review_count AS earlier_count
    FROM daily_demand AS today
    LEFT JOIN daily_demand AS earlier
        ON earlier.business_id = today.business_id AND today.date - earlier.date BETWEEN 1 AND 30
)
SELECT
    business_id, date, daily_review_count,
    coalesce(sum(earlier_count) FILTER (days_ago = 1), 0)::BIGINT AS yesterday_review_count,
    coalesce(sum(earlier_count) FILTER (days_ago <= 7), 0) / 7 AS mean_7_days,
    coalesce(sum(earlier_count) FILTER (days_ago <= 14), 0) / 14 AS mean_14_days,
    coalesce(sum(earlier_count), 0) / 30 AS mean_30_days
FROM pairs
GROUP BY ALL
