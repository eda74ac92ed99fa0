-- Restaurants' category tags, ranked by how many list them.
WITH pieces AS (
    SELECT business_id, unnest(string_split(categories, ',')) AS piece FROM distinct_restaurants
), tags AS (
    SELECT
        translate(trim(piece, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tag,
        count(DISTINCT business_id) AS restaurant_count
    FROM pieces
    GROUP BY ALL
)
SELECT
    tag,
    restaurant_count,
    restaurant_count / (SELECT count(*) FROM distinct_restaurants) AS share,
    row_number() OVER (ORDER BY restaurant_count DESC, tag)::INTEGER AS position,
    EXISTS (SELECT 1 FROM cuisine_patterns WHERE contains(tag, pattern)) AS is_flagged
FROM tags
WHERE tag <> ''
