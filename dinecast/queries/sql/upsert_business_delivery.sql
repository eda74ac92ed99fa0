-- The delivered businesses, and the archived ones that weren't delivered.
WITH delivered AS (
    SELECT * EXCLUDE (src_pos)
    FROM delivered_businesses
    WHERE business_id <> ''
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY src_pos) = 1
), same AS (
    SELECT * FROM delivered INTERSECT SELECT * FROM distinct_businesses
)
SELECT
    *,
    CASE
        WHEN business_id IN (SELECT business_id FROM same) THEN 'unchanged'
        WHEN business_id IN (SELECT business_id FROM distinct_businesses) THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM delivered
UNION ALL
SELECT *, 'kept' FROM distinct_businesses WHERE business_id NOT IN (SELECT business_id FROM delivered)
