-- The reviews that arrive within each wait after the end of their week.
WITH arrivals AS (
    SELECT received_at, date_trunc('week', date)::DATE + 7 AS week_end FROM distinct_reviews
)
SELECT
    waiting_days,
    count(received_at) FILTER (received_at < week_end + waiting_days) AS arrived_reviews,
    count(received_at) AS total_reviews,
    arrived_reviews / nullif(total_reviews, 0) AS arrived_share
FROM unnest([0, 1, 3, 7, 14, 30, 90, 365]) AS waits (waiting_days)
LEFT JOIN arrivals ON true
GROUP BY waiting_days
