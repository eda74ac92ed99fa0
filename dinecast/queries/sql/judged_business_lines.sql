-- Each delivered business line as text, with its status.
WITH sequences AS (
    -- In hexadecimal: a run of ASCII, the longest start of a UTF-8 sequence, or a stray byte.
    SELECT src_pos, line, regexp_extract_all(
        hex(line),
        '(?:[0-7].)+|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)(?:[89AB].)?'
        || '|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}|..'
    ) AS parts
    FROM business_lines
), decoded AS (
    SELECT
        src_pos,
        try(decode(line)) IS NULL AS is_repaired,
        regexp_replace(
            array_to_string([coalesce(try(decode(unhex(part))), chr(65533)) FOR part IN parts], ''),
            '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
        ) AS text
    FROM sequences
)
SELECT
    src_pos,
    text,
    CASE
        WHEN coalesce(text, '') = '' THEN 'blank'
        WHEN text NOT LIKE '{%' OR NOT json_valid(text) THEN 'malformed'
        -- json_valid lets trailing commas, NaN and Infinity pass.
        WHEN regexp_matches(regexp_replace(text, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
        THEN 'malformed'
        WHEN is_repaired THEN 'repaired'
        ELSE 'clean'
    END AS status
FROM decoded
