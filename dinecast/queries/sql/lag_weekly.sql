-- Every summarised week beside the previous active week's count.
SELECT *, lag(weekly_review_count) OVER (PARTITION BY business_id ORDER BY year, week) AS prev_week_review_count
FROM weekly_rollup
