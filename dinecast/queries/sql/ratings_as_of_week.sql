-- Each business-week beside the reviews written and received before it.
WITH weeks AS (
    SELECT business_id, date_trunc('week', date)::DATE AS week_start, count(*) AS weekly_review_count
    FROM distinct_reviews
    GROUP BY ALL
)
SELECT weeks.*, count(review_id) AS known_review_count, avg(stars) FILTER (isfinite(stars)) AS known_stars
FROM weeks
LEFT JOIN distinct_reviews AS known
    ON known.business_id = weeks.business_id AND date < week_start AND received_at < week_start
GROUP BY ALL
