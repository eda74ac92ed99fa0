-- Each feature's values in the test rows against those in the train rows.
WITH cells AS (
    SELECT *
    FROM (SELECT split, COLUMNS(* EXCLUDE (business_id, split, weekly_review_count))::DOUBLE FROM design_matrix)
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (split))))
    WHERE split <> 'unused'
)
SELECT
    feature,
    avg(value) FILTER (split = 'train') AS train_mean,
    avg(value) FILTER (split = 'test') AS test_mean,
    (test_mean - train_mean) / nullif(stddev_samp(value) FILTER (split = 'train'), 0) AS shift,
    round(min(value) FILTER (split = 'train') - min(value), 9) > 0
        OR round(max(value) - max(value) FILTER (split = 'train'), 9) > 0 AS leaves_range
FROM cells
GROUP BY feature
HAVING count(DISTINCT split) = 2
