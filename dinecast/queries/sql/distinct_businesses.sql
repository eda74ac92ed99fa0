-- The first record of each business id.
SELECT * EXCLUDE (src_pos)
FROM finite_businesses
WHERE business_id <> ''
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY src_pos) = 1
