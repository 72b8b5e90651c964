"""Naive DuckDB SQL reference implementations of selected queries, used by the tests to verify query results."""

REPEATED_SUBSTRINGS = """
WITH texts AS (SELECT doc_id, regexp_extract_all(hex(coalesce(text, '')), '..') AS bytes FROM documents),
bytes AS (SELECT doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place, len(bytes) AS size FROM texts),
windows AS (
    SELECT *, md5_number(string_agg(byte, '') OVER ahead) AS content FROM bytes
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING)
),
repeats AS (
    SELECT *, place + 99 <= size AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS removed FROM repeats
),
runs AS (SELECT *, lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS continues FROM covered)
SELECT doc_id, count(byte) AS n_bytes, count(byte) FILTER (removed) AS n_removed,
    count(byte) FILTER (removed AND NOT continues) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width, unnest([array_to_string(words[n + 1:n + width], ' ') FOR n IN range(len(words) - width + 1)])
        AS phrase
    FROM items WHERE width > 0
),
phrases AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS place,
        unnest([array_to_string(words[n + 1:n + width], ' ') FOR n IN range(len(words) - width + 1)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows)
),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word FROM phrases JOIN windows USING (phrase))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
