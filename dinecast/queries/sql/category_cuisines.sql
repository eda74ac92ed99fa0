-- Each category text that occurs, beside each cuisine found in it.
SELECT DISTINCT categories, cuisine
FROM businesses
JOIN cuisine_patterns
    ON contains(translate(categories, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), pattern)
