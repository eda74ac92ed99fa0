-- A calendar of every day that any review record has.
SELECT DISTINCT
    date AS calendar_date,
    dayofweek(date)::INTEGER AS day_of_week,
    day(date)::INTEGER AS day_of_month,
    dayname(date) AS day_name,
    month(date)::INTEGER AS month,
    year(date)::INTEGER AS year,
    (isodow(date) >= 6)::INTEGER AS is_weekend,
    ['winter', 'spring', 'summer', 'fall'][month(date) % 12 // 3 + 1] AS season,
    (strftime(date, '%m-%d') IN ('01-01', '02-14', '11-23', '11-24', '11-25', '11-26', '12-25', '12-26'))::INTEGER
        AS is_holiday
FROM usable_reviews
