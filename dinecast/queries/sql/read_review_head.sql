-- The records in the first 600,000 delivered review lines.
SELECT * FROM delivered_reviews WHERE line_number <= 600000
