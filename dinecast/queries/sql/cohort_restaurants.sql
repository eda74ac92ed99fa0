-- The first listing of each restaurant that has cohort reviews.
SELECT business_id, nullif(name, '') AS name, latitude, longitude, stars, review_count, categories
FROM city_listings
WHERE business_id IN (SELECT business_id FROM cohort_reviews)
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY src_pos) = 1
