-- Reviews of established restaurants around each opening, among its neighbours and in the rest of its city.
WITH opened AS MATERIALIZED (
    SELECT business_id, city, state, latitude, longitude, min(date) AS opening_date
    FROM distinct_restaurants
    JOIN daily_demand USING (business_id)
    GROUP BY ALL
), around AS MATERIALIZED (
    SELECT
        opening_date,
        business_id,
        sum(daily_review_count) FILTER (date < opening_date) AS earlier,
        sum(daily_review_count) FILTER (date >= opening_date) AS later
    FROM (SELECT DISTINCT opening_date FROM opened)
    JOIN daily_demand ON date BETWEEN opening_date - 91 AND opening_date + 90
    GROUP BY ALL
), pairs AS (
    SELECT
        own.business_id,
        own.opening_date,
        earlier,
        later,
        coalesce(
            other.latitude BETWEEN own.latitude - 0.00724 AND own.latitude + 0.00724
            AND other.longitude BETWEEN own.longitude - 0.00724 AND own.longitude + 0.00724,
            false
        ) AS is_nearby,
        other.city = own.city AND other.state = own.state AND NOT is_nearby AS is_elsewhere
    FROM opened AS own
    JOIN opened AS other ON other.opening_date < own.opening_date - 91
    LEFT JOIN around ON around.opening_date = own.opening_date AND around.business_id = other.business_id
    WHERE own.opening_date + 90 <= (SELECT max(date) FROM daily_demand)
), totals AS (
    SELECT
        business_id,
        opening_date,
        count(*) FILTER (is_nearby) AS neighbor_count,
        coalesce(sum(earlier) FILTER (is_nearby), 0)::BIGINT AS nearby_before,
        coalesce(sum(later) FILTER (is_nearby), 0)::BIGINT AS nearby_after,
        coalesce(sum(earlier) FILTER (is_elsewhere), 0)::BIGINT AS elsewhere_before,
        coalesce(sum(later) FILTER (is_elsewhere), 0)::BIGINT AS elsewhere_after
    FROM pairs
    GROUP BY ALL
)
SELECT *, nearby_after / nullif(nearby_before, 0) / nullif(elsewhere_after / nullif(elsewhere_before, 0), 0) AS lift
FROM totals
WHERE neighbor_count > 0
