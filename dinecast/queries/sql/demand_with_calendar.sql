-- The cohort's demand with its calendar features.
SELECT * EXCLUDE (calendar_date, season), season
FROM cohort_demand
JOIN review_calendar ON calendar_date = date
