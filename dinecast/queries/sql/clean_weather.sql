-- The first complete reading of each day, with its flags.
SELECT
    * EXCLUDE (src_pos),
    (precipitation > 0)::INTEGER AS has_precipitation,
    (precipitation > 0.1)::INTEGER AS heavy_precipitation,
    (temp_avg < 32)::INTEGER AS is_freezing
FROM weather_readings
WHERE weather_date IS NOT NULL AND temp_avg IS NOT NULL AND precipitation IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY weather_date ORDER BY src_pos) = 1
