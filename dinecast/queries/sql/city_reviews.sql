-- The usable review records of the city's restaurants, in all years and with copies.
SELECT * EXCLUDE (text)
FROM usable_reviews
WHERE business_id IN (SELECT business_id FROM city_listings)
