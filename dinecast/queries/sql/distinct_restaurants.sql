-- The first restaurant record of each business id, in any city.
SELECT * EXCLUDE (src_pos)
FROM finite_businesses
WHERE business_id <> '' AND contains(categories, 'Restaurants')
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY src_pos) = 1
