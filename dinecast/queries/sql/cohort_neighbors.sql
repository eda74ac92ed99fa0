-- Every cohort restaurant beside each other one in its box.
SELECT own.business_id, other.business_id AS neighbor_id, other.stars AS neighbor_stars
FROM cohort_restaurants AS own
LEFT JOIN cohort_restaurants AS other
    ON own.latitude - 0.00724 <= other.latitude AND other.latitude <= own.latitude + 0.00724
    AND own.longitude - 0.00724 <= other.longitude AND other.longitude <= own.longitude + 0.00724
    AND other.business_id <> own.business_id
