-- The restaurant records of the city under study, copies included.
SELECT *
FROM restaurant_listings
WHERE business_id <> '' AND city = 'Philadelphia' AND state = 'PA'
