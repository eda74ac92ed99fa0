-- The tenth counted review of each restaurant.
SELECT business_id, review_id, received_at, min(date) OVER arrivals AS first_date
FROM studied_reviews
WINDOW arrivals AS (PARTITION BY business_id ORDER BY src_pos)
QUALIFY row_number() OVER arrivals = 10
