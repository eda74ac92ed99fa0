-- Each cuisine's reviews per day of the week.
SELECT
    cuisine, day_of_week, day_name,
    count(*) AS review_count,
    count(*) / sum(count(*)) OVER (PARTITION BY cuisine) AS week_share
FROM cuisine_reviews
JOIN review_calendar ON calendar_date = date
GROUP BY cuisine, day_of_week, day_name
