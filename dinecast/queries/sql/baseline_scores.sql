-- The test scores of the naive rules.
WITH scores AS (
    SELECT
        model,
        count(*) AS test_rows,
        avg(abs(actual - predicted)) AS mae,
        sqrt(avg((actual - predicted) ** 2)) AS rmse,
        if(min(actual) = max(actual), (rmse = 0)::DOUBLE, 1 - rmse ** 2 / nullif(var_pop(actual), 0)) AS r2
    FROM baseline_predictions
    GROUP BY model
)
SELECT
    *,
    row_number() OVER (
        ORDER BY round(r2, 12) DESC, list_position(['previous_week', 'training_mean', 'restaurant_mean'], model)
    ) = 1 AS is_best
FROM scores
