-- The first complete delivered reading of each city and day.
SELECT * EXCLUDE (src_pos)
FROM delivered_weather
WHERE weather_date IS NOT NULL AND temp_avg IS NOT NULL AND precipitation IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, state, weather_date ORDER BY src_pos) = 1
