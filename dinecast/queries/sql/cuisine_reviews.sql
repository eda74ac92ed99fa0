-- Each cohort review once for each cuisine of its restaurant, and once for 'all'.
SELECT cuisine, business_id, date
FROM cohort_reviews
JOIN cohort_restaurants USING (business_id)
JOIN category_cuisines USING (categories)
UNION ALL
SELECT 'all', business_id, date FROM cohort_reviews
