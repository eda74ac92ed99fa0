-- The business record on each delivered line that holds one.
WITH objects AS MATERIALIZED (
    SELECT src_pos, text FROM judged_business_lines WHERE status IN ('clean', 'repaired')
)
SELECT
    src_pos,
    CASE WHEN json_type(text, 'business_id') = 'VARCHAR' THEN text ->> 'business_id' END AS business_id,
    CASE WHEN json_type(text, 'name') = 'VARCHAR' THEN text ->> 'name' END AS name,
    CASE WHEN json_type(text, 'city') = 'VARCHAR' THEN text ->> 'city' END AS city,
    CASE WHEN json_type(text, 'state') = 'VARCHAR' THEN text ->> 'state' END AS state,
    try_cast(json_extract(text, 'latitude')::VARCHAR AS DOUBLE) AS latitude,
    try_cast(json_extract(text, 'longitude')::VARCHAR AS DOUBLE) AS longitude,
    try_cast(json_extract(text, 'stars')::VARCHAR AS DOUBLE) AS stars,
    CASE
        WHEN try_cast(json_extract(text, 'review_count')::VARCHAR AS DOUBLE) % 1 = 0
        THEN try_cast(text ->> 'review_count' AS BIGINT)
    END AS review_count,
    CASE WHEN json_type(text, 'categories') = 'VARCHAR' THEN text ->> 'categories' END AS categories
FROM objects
