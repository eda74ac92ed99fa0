-- The first usable record of each review id.
SELECT *
FROM usable_reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY src_pos) = 1
