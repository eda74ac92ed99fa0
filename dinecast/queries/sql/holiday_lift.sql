-- Each cuisine's holidays against the ordinary same weekdays around them.
WITH days AS (
    SELECT
        *,
        strftime(date, '%m-%d') IN ('01-01', '02-14', '11-23', '11-24', '11-25', '11-26', '12-25', '12-26')
            AS is_holiday
    FROM cuisine_days
)
SELECT
    holiday.cuisine,
    holiday.date AS holiday_date,
    holiday.review_count,
    avg(usual.review_count) AS usual_reviews,
    holiday.review_count / nullif(usual_reviews, 0) AS lift
FROM days AS holiday
JOIN days AS usual ON usual.cuisine = holiday.cuisine AND abs(usual.date - holiday.date) IN (7, 14, 21, 28)
WHERE holiday.is_holiday AND NOT usual.is_holiday
GROUP BY holiday.cuisine, holiday.date, holiday.review_count
