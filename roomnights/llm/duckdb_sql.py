"""DuckDB SQL reference implementations of the exact corpus queries, enumerating every window by brute force."""

from __future__ import annotations

REPEATED_WORDS = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(range(len(words))) AS i, unnest(words) AS word FROM texts),
windows AS (
    SELECT doc_id, i, string_agg(word, ' ') OVER ahead AS content FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35),
repeated AS (SELECT doc_id, i, true AS opens FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1),
judged AS (
    SELECT *, count(opens) OVER (PARTITION BY doc_id ORDER BY i ROWS 34 PRECEDING) > 0 AS removed
    FROM words LEFT JOIN repeated USING (doc_id, i))
SELECT doc_id, count(i) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

REPEATED_BYTES = """
WITH texts AS (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS octets FROM documents),
octets AS (SELECT doc_id, unnest(range(len(octets))) AS i, unnest(octets) AS octet FROM texts),
windows AS (
    SELECT doc_id, i, string_agg(octet, '') OVER ahead AS content FROM octets
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50),
repeated AS (SELECT doc_id, i, true AS opens FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)),
judged AS (
    SELECT *, count(opens) OVER (PARTITION BY doc_id ORDER BY i ROWS 49 PRECEDING) > 0 AS removed,
           count(opens) OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) > 0 AS follows
    FROM octets LEFT JOIN repeated USING (doc_id, i))
SELECT doc_id, count(i) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND NOT follows) AS n_spans,
       sha256(unhex(coalesce(string_agg(octet, '' ORDER BY i) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

_NORMALISED_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_NORMALISED_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_NORMALISED_WORDS} AS words, least(len(words), 10) AS n FROM benchmark),
item_windows AS (
    SELECT item_id, unnest([words[i + 1 : i + n] FOR i IN range(len(words) - n + 1)]) AS content FROM items),
text_windows AS (
    SELECT doc_id, n, unnest(range(len(words) - n + 1)) AS start,
           unnest([words[i + 1 : i + n] FOR i IN range(len(words) - n + 1)]) AS content
    FROM texts, (SELECT DISTINCT n FROM items WHERE n > 0)),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + n)) AS i FROM text_windows JOIN item_windows USING (content))
SELECT doc_id, n_words, count(DISTINCT i) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""
