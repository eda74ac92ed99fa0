-- The daily demand of the cohort that the delivery alone gives, with names and temperatures.
WITH listed AS (
    SELECT business_id, nullif(name, '') AS name
    FROM delivered_businesses
    WHERE contains(categories, 'Restaurants') AND city = 'Philadelphia' AND state = 'PA'
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY src_pos) = 1
), firsts AS (
    SELECT business_id, date, name
    FROM usable_delivered_reviews
    JOIN listed USING (business_id)
    WHERE year(date) BETWEEN 2013 AND 2019
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_number) = 1
), kept AS (
    SELECT * FROM firsts QUALIFY count(*) OVER (PARTITION BY business_id) >= 10
)
SELECT business_id, date, count(*) AS daily_review_count, name, temp_avg
FROM kept
LEFT JOIN clean_delivered_weather ON weather_date = date AND city = 'Philadelphia' AND state = 'PA'
GROUP BY ALL
