-- Every archived weather record, renamed and typed.
SELECT
    src_pos,
    CASE
        WHEN regexp_matches(time, '^\d{4}-\d\d-\d\d') AND time >= '0001' THEN try_cast(left(time, 10) AS DATE)
    END AS weather_date,
    CASE WHEN isfinite(temperature_2m_max) THEN temperature_2m_max END AS temp_max,
    CASE WHEN isfinite(temperature_2m_mean) THEN temperature_2m_mean END AS temp_avg,
    CASE WHEN isfinite(temperature_2m_min) THEN temperature_2m_min END AS temp_min,
    weather_code,
    CASE WHEN isfinite(precipitation_sum) THEN precipitation_sum END AS precipitation
FROM weather_days
