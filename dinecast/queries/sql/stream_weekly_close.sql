-- Each business-week's review ids received before its close, and its rows received later.
SELECT
    business_id,
    week_start,
    count(DISTINCT review_id) FILTER (received_at < week_start + 14) AS on_time_reviews,
    count(*) FILTER (received_at >= week_start + 14) AS late_rows
FROM (SELECT *, date_trunc('week', date)::DATE AS week_start FROM usable_reviews)
GROUP BY ALL
