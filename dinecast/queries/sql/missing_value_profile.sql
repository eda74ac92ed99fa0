-- Missing values in each archive column, from one row per cell.
WITH records AS (
    SELECT 'businesses' AS source_table, to_json(businesses) AS record FROM businesses
    UNION ALL SELECT 'reviews', to_json(reviews) FROM reviews
    UNION ALL SELECT 'weather_days', to_json(weather_days) FROM weather_days
), names AS (
    SELECT 'businesses' AS source_table, column_name FROM (DESCRIBE businesses)
    UNION ALL SELECT 'reviews', column_name FROM (DESCRIBE reviews)
    UNION ALL SELECT 'weather_days', column_name FROM (DESCRIBE weather_days)
), cells AS (
    SELECT source_table, column_name, json_extract(record, column_name)::VARCHAR AS cell
    FROM names
    LEFT JOIN records USING (source_table)
    WHERE column_name <> 'src_pos'
)
SELECT
    source_table,
    column_name,
    count(cell) AS total_rows,
    count(*) FILTER (cell = 'null') AS null_rows,
    count(*) FILTER (cell = 'NaN') AS nan_rows,
    count(*) FILTER (cell = '""') AS empty_rows,
    (null_rows + nan_rows + empty_rows) / nullif(total_rows, 0) AS missing_share
FROM cells
GROUP BY source_table, column_name
