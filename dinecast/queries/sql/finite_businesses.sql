-- Every business record, with NaN and infinity as null.
SELECT * REPLACE (
    CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
    CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
    CASE WHEN isfinite(stars) THEN stars END AS stars
)
FROM businesses
