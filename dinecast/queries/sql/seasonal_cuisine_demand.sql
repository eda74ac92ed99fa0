-- Each cuisine's reviews per calendar year and season.
SELECT
    cuisine, year, season,
    count(*) AS review_count,
    count(DISTINCT business_id) AS restaurant_count,
    avg(is_weekend) AS weekend_share,
    count(*) / sum(count(*)) OVER (PARTITION BY cuisine, year) AS year_share,
    row_number() OVER (PARTITION BY cuisine, year ORDER BY count(*) DESC, season) = 1 AS is_peak
FROM cuisine_reviews
JOIN review_calendar ON calendar_date = date
GROUP BY cuisine, year, season
