-- The earliest rows of the cohort's demand.
SELECT * FROM cohort_demand ORDER BY date, business_id LIMIT 5
