-- The delivered business records.
SELECT * EXCLUDE (src_pos) FROM delivered_businesses
