-- For each restaurant, all those that a chain of neighbours leads to.
WITH RECURSIVE links AS (
    SELECT business_id AS one, neighbor_id AS other FROM neighbor_pairs WHERE neighbor_id IS NOT NULL
), both_ways AS (
    SELECT unnest([one, other]) AS start, unnest([other, one]) AS finish FROM links
), reach (business_id, reached) AS (
    SELECT business_id, business_id FROM distinct_restaurants
    UNION
    SELECT business_id, finish FROM reach JOIN both_ways ON start = reached
)
SELECT business_id, min(reached) AS district_id, count(*) AS district_size
FROM reach
GROUP BY business_id
