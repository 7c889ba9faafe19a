"""Reference SQL (DuckDB dialect) for the text counts, over a view ``documents``."""

_LINES = """l AS (SELECT unnest(string_split(regexp_replace(text, '\\r?\\n$', ''), chr(10))) AS line
                FROM documents WHERE text IS NOT NULL),
l2 AS (SELECT regexp_replace(line, '\\r$', '') AS line FROM l)"""

WORD_COUNT = f"""
WITH {_LINES},
t AS (SELECT line, regexp_replace(line, '[ \\t]+$', '') AS s FROM l2),
w AS (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
                         ELSE regexp_split_to_array(s, '[ \\t]') END) AS word FROM t)
SELECT word, count(*) AS n FROM w GROUP BY word
"""

CHAR_COUNT = """
WITH c AS (SELECT unnest(string_split(regexp_replace(text, '\\r?\\n', '', 'g'), '')) AS ch
           FROM documents WHERE text IS NOT NULL)
SELECT ch, count(*) AS n FROM c WHERE ch <> '' GROUP BY ch
"""
