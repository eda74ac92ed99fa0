-- The size of each year when 2019 is counted after the merge, and the others before it.
WITH days AS (
    SELECT * FROM daily_demand WHERE year(date) <> 2019
    UNION ALL
    SELECT * EXCLUDE (added_reviews) FROM merge_review_delivery WHERE year(date) = 2019
)
SELECT
    year(date)::INTEGER AS year,
    count(*) AS demand_rows,
    count(DISTINCT business_id) AS business_count,
    sum(daily_review_count)::BIGINT AS review_count
FROM days
GROUP BY ALL
