-- The cohort's reviews per business and week.
SELECT business_id, date_trunc('week', date)::DATE AS week_start, count(*) AS weekly_review_count
FROM cohort_reviews
GROUP BY ALL
