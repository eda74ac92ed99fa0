-- The typed data lines of every weather file.
WITH body AS (
    SELECT src_pos, city, state, string_split(rtrim(line, chr(13)), ',') AS fields
    FROM weather_lines
    QUALIFY row_number() OVER (PARTITION BY city, state ORDER BY src_pos) > 3 AND regexp_matches(line, '\S')
), headed AS (
    SELECT
        *,
        first(fields) OVER file AS header,
        [if(isfinite(number), number, NULL) FOR number IN [try_cast(field AS DOUBLE) FOR field IN fields]] AS numbers
    FROM body
    WINDOW file AS (PARTITION BY city, state ORDER BY src_pos)
    QUALIFY row_number() OVER file > 1
), named AS (
    SELECT
        *,
        fields[list_position(header, 'time')] AS day,
        numbers[list_position(header, 'weather_code (wmo code)')] AS code
    FROM headed
)
SELECT
    src_pos, city, state,
    CASE WHEN regexp_matches(day, '^\d{4}-\d\d-\d\d') AND day >= '0001' THEN try_cast(left(day, 10) AS DATE) END
        AS weather_date,
    numbers[list_position(header, 'temperature_2m_max')] AS temp_max,
    numbers[list_position(header, 'temperature_2m_mean')] AS temp_avg,
    numbers[list_position(header, 'temperature_2m_min')] AS temp_min,
    CASE WHEN code % 1 = 0 THEN try_cast(code AS INTEGER) END AS weather_code,
    numbers[list_position(header, 'precipitation_sum (inch)')] AS precipitation
FROM named
