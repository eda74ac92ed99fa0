-- The delivered review records that have both ids and a day, copies included.
SELECT * REPLACE (try_cast(left(date, 10) AS DATE) AS date)
FROM delivered_reviews AS record
WHERE review_id <> '' AND business_id <> '' AND regexp_matches(record.date, '^\d{4}-\d\d-\d\d')
    AND try_cast(left(record.date, 10) AS DATE) >= DATE '0001-01-01'
