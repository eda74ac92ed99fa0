-- Each restaurant's competitors by great-circle distance.
WITH placed AS (
    SELECT business_id, stars, radians(latitude) AS north, radians(longitude) AS east
    FROM distinct_restaurants
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), pairs AS (
    SELECT
        own.business_id,
        other.stars AS other_stars,
        2 * 3958.8 * asin(least(1, sqrt(
            sin((other.north - own.north) / 2) ** 2
            + cos(own.north) * cos(other.north) * sin((other.east - own.east) / 2) ** 2
        ))) AS miles
    FROM placed AS own
    JOIN placed AS other ON other.business_id <> own.business_id
    WHERE miles <= 0.5
)
SELECT
    business_id, count(miles) AS competitor_count, avg(other_stars) AS avg_competitor_stars,
    min(miles) AS nearest_miles
FROM distinct_restaurants
LEFT JOIN pairs USING (business_id)
GROUP BY business_id
