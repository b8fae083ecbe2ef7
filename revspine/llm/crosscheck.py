"""DuckDB reference queries for the corpus jobs expressible in plain SQL, used as an independent check on small data."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS content FROM documents)
WINDOW copies AS (PARTITION BY content)
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE
    split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN_SQL}) AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id,
            unnest([array_to_string(words[i:i + 4], ' ') FOR i IN generate_series(1, greatest(len(words) - 4, 1))])
                AS shingle
        FROM split WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS (
        SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)),
    reachable AS (
        SELECT doc_id, doc_id AS reached FROM sizes
        UNION
        SELECT doc_id, other FROM reachable JOIN links ON one = reached)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""

WORDS_WITHOUT_REPEATS = f"""
WITH
    split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN_SQL}) AS words FROM documents),
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words,
            unnest([array_to_string(words[i:i + 19], ' ') FOR i IN generate_series(1, len(words))]) AS passage
        FROM split),
    judged AS (
        SELECT *,
            place + 19 <= n_words AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
        FROM placed),
    covered AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
