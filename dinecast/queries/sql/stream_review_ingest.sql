-- The earliest usable delivered line of each review id.
SELECT * EXCLUDE (line_number)
FROM usable_delivered_reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_number) = 1
