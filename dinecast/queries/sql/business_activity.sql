-- Every listed or reviewed business, with its claimed and observed reviews.
SELECT
    business_id,
    count(review_id) AS observed_reviews,
    min(date) AS first_date,
    max(date) AS last_date,
    any_value(review_count) AS listed_review_count,
    listed_review_count - observed_reviews AS unseen_reviews,
    CASE
        WHEN count(listed.business_id) = 0 THEN 'unlisted'
        WHEN observed_reviews = 0 THEN 'unreviewed'
        WHEN observed_reviews < 10 THEN 'quiet'
        ELSE 'active'
    END AS status
FROM distinct_businesses AS listed
FULL JOIN distinct_reviews USING (business_id)
GROUP BY business_id
