-- The history rows after the merge that weren't there before it.
WITH recent AS (
    SELECT
        business_id, date, daily_review_count,
        list(daily_review_count) OVER (
            PARTITION BY business_id ORDER BY date DESC ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING
        ) AS counts
    FROM merge_review_delivery
), different AS (
    SELECT
        * EXCLUDE (counts),
        counts[1] AS previous_day_review_count,
        (2000 * list_sum(counts[:7]) // len(counts[:7]) + 1) // 2 / 1000 AS moving_avg_7_day,
        (2000 * list_sum(counts[:14]) // len(counts[:14]) + 1) // 2 / 1000 AS moving_avg_14_day,
        (2000 * list_sum(counts) // len(counts) + 1) // 2 / 1000 AS moving_avg_30_day
    FROM recent
    EXCEPT
    SELECT * FROM demand_trailing_means
)
SELECT different.*, if(archived.date IS NULL, 'inserted', 'updated') AS change
FROM different
LEFT JOIN daily_demand AS archived USING (business_id, date)
