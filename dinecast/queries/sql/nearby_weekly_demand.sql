-- Each cohort week beside the neighbours' reviews in it and in the week before.
WITH nearby AS (
    SELECT pair.business_id, week_start, sum(weekly_review_count)::BIGINT AS total
    FROM cohort_neighbors AS pair
    JOIN cohort_weeks ON cohort_weeks.business_id = neighbor_id
    GROUP BY ALL
)
SELECT
    own.*,
    coalesce(this_week.total, 0) AS nearby_review_count,
    coalesce(last_week.total, 0) AS nearby_last_week_count,
    weekly_review_count / (weekly_review_count + nearby_review_count) AS local_share
FROM cohort_weeks AS own
LEFT JOIN nearby AS this_week ON this_week.business_id = own.business_id AND this_week.week_start = own.week_start
LEFT JOIN nearby AS last_week ON last_week.business_id = own.business_id AND last_week.week_start = own.week_start - 7
