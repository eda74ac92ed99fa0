-- The cuisine flags of each category text that occurs, null included.
SELECT categories, COLUMNS('^cuisine_')::INTEGER
FROM (
    SELECT DISTINCT categories, 'cuisine_' || cuisine AS flag
    FROM businesses
    LEFT JOIN category_cuisines USING (categories)
)
PIVOT (count(*) FOR flag IN (
    cuisine_pizza, cuisine_chinese, cuisine_italian, cuisine_mexican, cuisine_american, cuisine_asian,
    cuisine_japanese, cuisine_indian, cuisine_thai, cuisine_vietnamese, cuisine_korean, cuisine_spanish,
    cuisine_french, cuisine_middle_eastern, cuisine_burger, cuisine_seafood, cuisine_vegetarian, cuisine_vegan,
    cuisine_cafe, cuisine_deli
))
