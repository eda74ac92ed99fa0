-- The cohort's demand with its competition features.
SELECT *
FROM cohort_demand
JOIN cohort_competition USING (business_id)
