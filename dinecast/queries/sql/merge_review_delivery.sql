-- Daily demand over the archived reviews and the delivered ones with new ids.
WITH merged AS (
    SELECT business_id, date, false AS is_added FROM distinct_reviews
    UNION ALL
    SELECT business_id, date, true
    FROM stream_review_ingest
    WHERE review_id NOT IN (SELECT review_id FROM distinct_reviews)
)
SELECT business_id, date, count(*) AS daily_review_count, count(*) FILTER (is_added) AS added_reviews
FROM merged
GROUP BY ALL
