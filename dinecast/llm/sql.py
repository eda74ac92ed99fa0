"""Results of the corpus queries in plain DuckDB SQL, where SQL can state them. The tests compare the two."""

NEAR_DUPLICATES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward, lead(word, 3) OVER onward,
        lead(word, 4) OVER onward
    ) AS shingle
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n_shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * n_shared >= 75 * (a.n_shingles + b.n_shingles - n_shared)
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT
    doc_id,
    n_shingles,
    (SELECT min(other_id) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

BOILERPLATE_REMOVAL = r"""
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents WHERE text <> ''
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split)
), boilerplate AS (
    SELECT bare, true AS is_removed FROM lines WHERE bare <> '' GROUP BY bare HAVING count(DISTINCT source) >= 10
), cleaned AS (
    SELECT
        doc_id,
        count(*) AS n_lines,
        count(is_removed) AS n_removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_removed IS NULL), '') AS rest
    FROM lines LEFT JOIN boilerplate USING (bare)
    GROUP BY doc_id
)
SELECT
    doc_id,
    coalesce(n_lines, 0) AS n_lines,
    coalesce(n_removed_lines, 0) AS n_removed_lines,
    coalesce(rest, text) AS text
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
