-- Each cohort restaurant's ten closest rivals by the reviewers that they share.
WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY business_id) AS reviewers
    FROM (SELECT DISTINCT business_id, user_id FROM cohort_reviews WHERE user_id IS NOT NULL)
), pairs AS (
    SELECT
        own.business_id,
        other.business_id AS rival_id,
        count(*) AS shared_reviewers,
        count(*) / (any_value(own.reviewers + other.reviewers) - count(*)) AS overlap
    FROM visits AS own
    JOIN visits AS other ON own.user_id = other.user_id AND own.business_id <> other.business_id
    GROUP BY own.business_id, other.business_id
)
SELECT
    pairs.business_id,
    rival_id,
    (row_number() OVER (PARTITION BY pairs.business_id ORDER BY overlap DESC, rival_id))::INTEGER AS position,
    shared_reviewers,
    overlap,
    neighbor_id IS NOT NULL AS is_nearby
FROM pairs
LEFT JOIN cohort_neighbors AS near ON near.business_id = pairs.business_id AND neighbor_id = rival_id
QUALIFY position <= 10
