-- The size of every city's own cohort.
WITH listed AS (
    SELECT DISTINCT city, state, business_id
    FROM businesses
    WHERE business_id <> '' AND contains(categories, 'Restaurants') AND city <> '' AND state <> ''
), firsts AS (
    SELECT city, state, business_id, date
    FROM usable_reviews
    JOIN listed USING (business_id)
    WHERE year(date) BETWEEN 2013 AND 2019
    QUALIFY row_number() OVER (PARTITION BY city, state, review_id ORDER BY src_pos) = 1
), kept AS (
    SELECT * FROM firsts QUALIFY count(*) OVER (PARTITION BY city, state, business_id) >= 10
)
SELECT
    city,
    state,
    count(DISTINCT business_id) AS restaurant_count,
    count(DISTINCT business_id) FILTER (date IS NOT NULL) AS active_restaurants,
    count(date) AS review_rows,
    count(DISTINCT (business_id, date)) FILTER (date IS NOT NULL) AS demand_rows,
    min(date) AS start_date,
    max(date) AS end_date
FROM listed
LEFT JOIN kept USING (city, state, business_id)
GROUP BY city, state
