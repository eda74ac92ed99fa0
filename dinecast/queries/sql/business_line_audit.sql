-- The delivered business lines by status.
SELECT status, count(src_pos) AS line_count, min(src_pos) AS first_src_pos
FROM unnest(['blank', 'malformed', 'repaired', 'clean']) AS statuses (status)
LEFT JOIN judged_business_lines USING (status)
GROUP BY status
