-- The studied reviews of restaurants that have at least ten.
SELECT *
FROM deduplicated_reviews
QUALIFY count(*) OVER (PARTITION BY business_id) >= 10
