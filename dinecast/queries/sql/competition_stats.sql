-- The number and rounded mean rating of each restaurant's neighbours.
SELECT
    business_id,
    count(neighbor_id) AS nearby_restaurant_count,
    round(sum(neighbor_stars) * 1000 / count(neighbor_stars)) / 1000 AS avg_nearby_stars
FROM neighbor_pairs
GROUP BY business_id
