-- The distribution of the panel's weekly review count.
SELECT
    count(*) AS week_count,
    avg(weekly_review_count) AS mean,
    stddev_samp(weekly_review_count) AS std,
    min(weekly_review_count) AS minimum,
    quantile_cont(weekly_review_count, 0.25) AS p25,
    quantile_cont(weekly_review_count, 0.5) AS p50,
    quantile_cont(weekly_review_count, 0.75) AS p75,
    max(weekly_review_count) AS maximum
FROM weekly_panel
