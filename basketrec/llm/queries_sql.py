"""Brute-force DuckDB SQL reference implementations of the exact corpus queries."""

TEXTS_WITHOUT_BOILERPLATE = """
WITH docs AS (SELECT row_number() OVER () AS doc, * FROM documents),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (
        SELECT doc, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
        FROM (SELECT doc, source, string_split(text, chr(10)) AS parts FROM docs)
    )
),
marked AS (
    SELECT *, content != '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 8 AS is_cut
    FROM lines
)
SELECT
    doc_id,
    CASE WHEN text IS NOT NULL
        THEN coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT is_cut), '')
    END AS text,
    count(line) AS n_lines,
    count(line) FILTER (is_cut) AS n_removed
FROM docs LEFT JOIN marked USING (doc)
GROUP BY doc, doc_id, docs.text
"""

NEAR_COPY_GROUPS = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM words
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON one = a.doc_id JOIN sizes b ON other = b.doc_id
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)
),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON target = one
)
SELECT doc_id, n AS n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n
"""
