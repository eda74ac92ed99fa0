-- The cuisine flags of every business.
SELECT business_id, flags.* EXCLUDE (categories)
FROM distinct_businesses AS business
JOIN category_flags AS flags ON flags.categories IS NOT DISTINCT FROM business.categories
