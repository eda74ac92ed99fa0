-- Each cuisine, and the lower-case text that marks it: the first word of its name.
SELECT cuisine, split_part(cuisine, '_', 1) AS pattern
FROM unnest([
    'pizza', 'chinese', 'italian', 'mexican', 'american', 'asian', 'japanese', 'indian', 'thai', 'vietnamese',
    'korean', 'spanish', 'french', 'middle_eastern', 'burger', 'seafood', 'vegetarian', 'vegan', 'cafe', 'deli'
]) AS names (cuisine)
