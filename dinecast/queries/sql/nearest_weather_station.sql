-- The closest of all weather stations to each business.
WITH stations AS (
    SELECT
        city, state,
        try_cast(split_part(line, ',', 1) AS DOUBLE) AS latitude,
        try_cast(split_part(line, ',', 2) AS DOUBLE) AS longitude
    FROM weather_lines
    QUALIFY row_number() OVER (PARTITION BY city, state ORDER BY src_pos) = 2
)
SELECT
    business_id,
    station.city AS station_city,
    station.state AS station_state,
    CASE WHEN station.city IS NOT NULL THEN 2 * 3958.8 * asin(least(1, sqrt(
        sin(radians(station.latitude - own.latitude) / 2) ** 2
        + cos(radians(own.latitude)) * cos(radians(station.latitude))
            * sin(radians(station.longitude - own.longitude) / 2) ** 2
    ))) END AS distance_miles
FROM distinct_businesses AS own
LEFT JOIN stations AS station
    ON abs(own.latitude) <= 90 AND abs(own.longitude) <= 180
    AND abs(station.latitude) <= 90 AND abs(station.longitude) <= 180
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY distance_miles, station_city, station_state) = 1
