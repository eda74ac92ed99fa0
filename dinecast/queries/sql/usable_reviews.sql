-- The review records that have both ids and a day, copies included.
SELECT * EXCLUDE (day) REPLACE (day AS date)
FROM dated_reviews
WHERE review_id <> '' AND business_id <> '' AND day IS NOT NULL
