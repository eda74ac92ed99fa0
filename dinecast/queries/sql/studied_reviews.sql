-- The city's reviews in the years under study, each id once.
SELECT *
FROM reviews_in_years
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY src_pos) = 1
