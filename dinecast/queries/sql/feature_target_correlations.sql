-- Each feature's spread and correlation with the target over the train rows.
WITH train AS (
    -- The row of nulls keeps every feature listed when there are no train rows.
    SELECT COLUMNS(* EXCLUDE (business_id, split))::DOUBLE FROM design_matrix WHERE split = 'train'
    UNION ALL BY NAME SELECT NULL::DOUBLE AS weekly_review_count
)
SELECT
    feature,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    CASE WHEN std > 0 AND stddev_samp(weekly_review_count) > 0 THEN corr(value, weekly_review_count) END AS correlation
FROM train
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (weekly_review_count))))
GROUP BY feature
