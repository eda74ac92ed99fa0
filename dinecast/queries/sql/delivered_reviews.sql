-- The review record on each delivered line that holds one.
WITH numbered AS (
    SELECT
        row_number() OVER (ORDER BY src_pos) AS line_number,
        regexp_replace(line, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS text
    FROM review_lines
), objects AS MATERIALIZED (
    SELECT *
    FROM numbered
    WHERE text LIKE '{%' AND json_valid(text)
        AND NOT regexp_matches(regexp_replace(text, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
), fields AS (
    SELECT
        line_number,
        CASE WHEN json_type(text, 'review_id') = 'VARCHAR' THEN text ->> 'review_id' END AS review_id,
        CASE WHEN json_type(text, 'business_id') = 'VARCHAR' THEN text ->> 'business_id' END AS business_id,
        CASE WHEN json_type(text, 'user_id') = 'VARCHAR' THEN text ->> 'user_id' END AS user_id,
        try_cast(json_extract(text, 'stars')::VARCHAR AS DOUBLE) AS stars,
        CASE WHEN json_type(text, 'date') = 'VARCHAR' THEN text ->> 'date' END AS date,
        [try_cast(vote::VARCHAR AS DOUBLE) FOR vote IN json_extract(text, ['useful', 'funny', 'cool'])] AS votes
    FROM objects
)
SELECT
    * EXCLUDE (votes),
    CASE WHEN votes[1] % 1 = 0 THEN try_cast(votes[1] AS INTEGER) END AS useful,
    CASE WHEN votes[2] % 1 = 0 THEN try_cast(votes[2] AS INTEGER) END AS funny,
    CASE WHEN votes[3] % 1 = 0 THEN try_cast(votes[3] AS INTEGER) END AS cool
FROM fields
