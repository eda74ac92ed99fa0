-- Each repeated review id, and how its records differ.
SELECT
    review_id,
    count(*) AS copies,
    min(src_pos) AS first_src_pos,
    count(DISTINCT (business_id, user_id, stars, date, useful, funny, cool, text)) AS versions,
    CASE WHEN versions = 1 THEN 'identical' WHEN count(DISTINCT (business_id, day)) > 1 THEN 'moved' ELSE 'edited' END
        AS kind
FROM dated_reviews
WHERE review_id <> ''
GROUP BY review_id
HAVING copies > 1
