-- The archive rows that break a constraint.
WITH keyed AS (
    SELECT 'businesses' AS source_table, src_pos, nullif(business_id, '') AS key_value, false AS is_orphan
    FROM businesses
    UNION ALL
    SELECT 'weather_days', src_pos, weather_date::VARCHAR, false FROM weather_readings
    UNION ALL
    SELECT
        'reviews', src_pos, nullif(review_id, ''),
        business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM distinct_businesses)
    FROM reviews
)
SELECT
    source_table, src_pos, key_value,
    CASE
        WHEN key_value IS NULL THEN 'missing_key'
        WHEN is_orphan THEN 'unknown_business'
        WHEN row_number() OVER (PARTITION BY source_table, key_value, is_orphan ORDER BY src_pos) > 1
        THEN 'duplicate_key'
    END AS reason
FROM keyed
QUALIFY reason IS NOT NULL
