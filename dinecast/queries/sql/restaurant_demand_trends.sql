-- The least-squares line through each restaurant's weeks.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY week_start) AS number FROM dense_weekly_demand
), fitted AS (
    SELECT
        business_id, count(*) AS week_count, avg(weekly_review_count) AS mean_weekly_reviews,
        CASE WHEN count(*) > 1 THEN regr_slope(weekly_review_count, number) END AS raw_slope
    FROM numbered
    GROUP BY business_id
)
SELECT
    * EXCLUDE (raw_slope),
    if(abs(raw_slope) <= 1e-9, 0, raw_slope) AS slope,
    ['fading', 'flat', 'growing'][sign(slope) + 2] AS trend
FROM fitted
