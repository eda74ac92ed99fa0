-- Daily demand, with the arrival of each day's last counted review.
SELECT business_id, date, count(*) AS daily_review_count, max(received_at) AS last_received_at
FROM distinct_reviews
GROUP BY ALL
