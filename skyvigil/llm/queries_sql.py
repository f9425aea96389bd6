"""Brute-force DuckDB equivalents of the queries in `llm.queries` that can be expressed in SQL."""

REPEATED_STRINGS_SQL = """
WITH texts AS (SELECT doc_id, regexp_extract_all(hex(coalesce(text, '')), '..') AS bytes FROM documents),
bytes AS (SELECT doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place FROM texts),
windows AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS string
    FROM bytes),
judged AS (
    SELECT doc_id, place, byte,
           length(string) = 100 AND min(doc_id) OVER (PARTITION BY string) < doc_id AS repeated
    FROM windows),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged),
opened AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN opened USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(replace(lower(whole), 'ß', 'ss'), '[\pL\pN\pM]+') AS words
    FROM documents),
sets AS (
    SELECT doc_id, if(words = [], [whole], list_distinct(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))])) AS shingles
    FROM worded),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
reach(doc_id, other) AS (
    FROM links UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON reach.other = links.doc_id)
SELECT doc_id, min(other) AS class_id,
       (SELECT count(*) - 1 FROM links WHERE links.doc_id = reach.doc_id) AS n_links
FROM reach GROUP BY doc_id
"""
