"""DuckDB reference SQL for the `queries` whose results can be specified exactly.

These statements enumerate every window and compare every overlapping pair, so they are only
suitable for small tables.
"""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _tokenize_sql(text_expr: str) -> str:
    return rf"regexp_extract_all(coalesce({text_expr}, ''), '[^\x20\x09-\x0D]+')"


def _duplicate_positions_sql(width: int) -> str:
    """Build SQL for the positions covered by `windows` that also occur under a smaller `doc_id`."""
    return f"""
        SELECT DISTINCT doc_id, unnest(range(start, start + {width})) AS position, true AS gone
        FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content))
    """


NEAR_DUPLICATE_GROUPS_SQL = f"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, {_tokenize_sql(f"translate(text, '{_UPPER}', '{_UPPER.lower()}')")} AS words
        FROM documents
    ), shingles AS (
        SELECT DISTINCT doc_id, unnest([
            array_to_string(words[start:start + 4], ' ')
            FOR start IN generate_series(1, greatest(len(words) - 4, 1))
        ]) AS shingle
        FROM worded WHERE len(words) > 0
    ), sizes AS (
        SELECT doc_id, count(shingle) AS size FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY 1
    ), links AS (
        SELECT a, b
        FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
              FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
        JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * shared >= 75 * (x.size + y.size - shared)
    ), reachable AS (
        SELECT doc_id, doc_id AS other FROM worded
        UNION SELECT doc_id, b FROM reachable JOIN links ON a = other
    )
    SELECT doc_id, size AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
    FROM sizes JOIN reachable USING (doc_id) GROUP BY 1, 2
"""

WORD_DEDUP_SQL = f"""
    WITH worded AS (SELECT doc_id, {_tokenize_sql("text")} AS words FROM documents),
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM worded
    ), windows AS (
        SELECT doc_id, position AS start, string_agg(word, ' ') OVER ahead AS content FROM placed
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
        )
        QUALIFY count(*) OVER ahead = 13
    )
    SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (gone IS NULL), ''))
               AS kept_sha256
    FROM worded LEFT JOIN placed USING (doc_id)
    LEFT JOIN ({_duplicate_positions_sql(13)}) USING (doc_id, position)
    GROUP BY doc_id
"""

BYTE_DEDUP_SQL = f"""
    WITH spelt AS (
        SELECT doc_id, regexp_extract_all(hex(encode(coalesce(text, ''))), '..') AS bytes
        FROM documents
    ), placed AS (
        SELECT doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS position FROM spelt
    ), windows AS (
        SELECT doc_id, start, encode(text)[start:start + 49] AS content
        FROM (SELECT *, unnest(generate_series(1, strlen(text) - 49)) AS start FROM documents)
    ), judged AS (
        SELECT *, lag(gone) OVER (PARTITION BY doc_id ORDER BY position) AS previous_gone
        FROM placed LEFT JOIN ({_duplicate_positions_sql(50)}) USING (doc_id, position)
    )
    SELECT doc_id, count(byte) AS n_bytes, count(gone) AS n_removed,
           count(gone) FILTER (previous_gone IS NULL) AS n_spans,
           sha256(unhex(coalesce(string_agg(byte, '' ORDER BY position) FILTER (gone IS NULL), '')))
               AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id)
    GROUP BY doc_id
"""
