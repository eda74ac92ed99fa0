-- The 20 cities with the most restaurant records.
SELECT
    row_number() OVER (ORDER BY count(*) DESC, city, state)::INTEGER AS position,
    city, state, count(*) AS restaurant_rows
FROM businesses
WHERE contains(categories, 'Restaurants') AND city IS NOT NULL AND state IS NOT NULL
GROUP BY city, state
QUALIFY position <= 20
