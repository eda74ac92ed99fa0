-- The test rows as each of three naive rules predicts them.
WITH train AS (
    SELECT business_id, weekly_review_count FROM design_matrix WHERE split = 'train'
), own_means AS (
    SELECT business_id, avg(weekly_review_count) AS own_mean FROM train GROUP BY business_id
), test AS (
    SELECT *, (SELECT avg(weekly_review_count) FROM train) AS training_mean FROM design_matrix WHERE split = 'test'
)
SELECT
    unnest(['previous_week', 'training_mean', 'restaurant_mean']) AS model,
    business_id, year, week, month, has_precipitation,
    weekly_review_count AS actual,
    unnest([prev_week_review_count, training_mean, coalesce(own_mean, training_mean)]) AS predicted
FROM test
LEFT JOIN own_means USING (business_id)
WHERE training_mean IS NOT NULL
