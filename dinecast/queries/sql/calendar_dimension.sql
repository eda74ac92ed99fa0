-- The calendar of the dates that have demand.
SELECT *
FROM review_calendar
WHERE calendar_date IN (SELECT date FROM daily_demand)
