-- The days with at least three times the mean of the seven active days before.
SELECT business_id, date, daily_review_count, moving_avg_7_day
FROM demand_trailing_means
WINDOW recent AS (PARTITION BY business_id ORDER BY date DESC ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING)
QUALIFY count(*) OVER recent = 7 AND 7 * daily_review_count >= 3 * sum(daily_review_count) OVER recent
