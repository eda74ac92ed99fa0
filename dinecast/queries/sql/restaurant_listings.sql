-- The business records that list a restaurant, copies included.
SELECT *
FROM finite_businesses
WHERE contains(categories, 'Restaurants')
