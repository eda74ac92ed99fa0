-- Each restaurant's neighbours that share one of its cuisines.
WITH menus AS (
    SELECT business_id, cuisine, stars FROM distinct_restaurants JOIN category_cuisines USING (categories)
), rivals AS (
    SELECT pair.*, cuisine FROM neighbor_pairs AS pair JOIN menus ON menus.business_id = neighbor_id
)
SELECT
    business_id,
    cuisine,
    count(neighbor_id) AS rival_count,
    avg(neighbor_stars) AS avg_rival_stars,
    CASE WHEN stars IS NOT NULL THEN count(*) FILTER (neighbor_stars > stars) END AS better_rivals
FROM menus
LEFT JOIN rivals USING (business_id, cuisine)
GROUP BY business_id, cuisine, stars
