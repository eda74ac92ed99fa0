-- The studied reviews in the cleaned schema.
SELECT
    review_id, business_id, nullif(user_id, '') AS user_id, try_cast(trunc(stars) AS INTEGER) AS stars,
    date, useful, funny, cool
FROM studied_reviews
