-- Every review record, with the day that its date text starts with, if any.
SELECT
    *,
    CASE
        WHEN regexp_matches(date, '^\d{4}-\d\d-\d\d') AND date >= '0001' THEN try_cast(left(date, 10) AS DATE)
    END AS day
FROM reviews
