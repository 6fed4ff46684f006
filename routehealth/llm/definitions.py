"""DuckDB SQL reference implementations of corpus queries, used to test the Spark versions."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1), lambda at_word: array_to_string(
            words[at_word : at_word + 4], ' '))) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS partner, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL),
links AS (
    SELECT shared.doc_id, partner
    FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = partner
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)),
reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = target)
SELECT doc_id, n_shingles,
    (SELECT min(target) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""
