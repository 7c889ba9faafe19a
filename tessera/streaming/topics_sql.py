"""Reference SQL (DuckDB dialect) for the final state of the topic streams."""

from tessera.plans.logs_sql import _ip_number

PROVINCE_VISIT_COUNTS = f"""
WITH a AS (SELECT DISTINCT ON (partition, "offset") value FROM topic_records WHERE topic = 'access'),
v AS (SELECT {_ip_number("split_part(value, '|', 2)")} AS ipn FROM a),
p AS (SELECT coalesce((SELECT province FROM ip_ranges r WHERE r.lo <= v.ipn AND v.ipn <= r.hi
                       ORDER BY r.lo DESC LIMIT 1), '未知') AS province FROM v)
SELECT province, count(*) AS n FROM p GROUP BY province
"""

RUNNING_WORD_COUNT = """
WITH w AS (SELECT DISTINCT ON (partition, "offset") value FROM topic_records WHERE topic = 'wordlines'),
t AS (SELECT value, regexp_replace(value, '[ \\t]+$', '') AS s FROM w),
x AS (SELECT unnest(CASE WHEN value = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
                         ELSE regexp_split_to_array(s, '[ \\t]') END) AS word FROM t)
SELECT word, count(*) AS n FROM x GROUP BY word
"""

RESUMABLE_SINK = """
SELECT DISTINCT topic, partition, "offset", key, value, ts FROM topic_records
"""

HOURLY_VISITORS = """
WITH a AS (SELECT DISTINCT ON (partition, "offset") value FROM topic_records WHERE topic = 'access'),
v AS (SELECT CASE WHEN regexp_full_match(split_part(value, '|', 1), '[0-9]+') THEN TRY_CAST(split_part(value, '|', 1) AS BIGINT) END AS ms,
             split_part(value, '|', 2) AS ip, regexp_extract(value, '^[^|]*[|][^|]*[|](.*)$', 1, 's') AS url
      FROM a WHERE regexp_matches(value, '[|].*[|]', 's'))
SELECT ms - ms % 3600000 AS hour_ms, split_part(string_split(url, '//')[-1], '.', 1) AS course, count(*) AS visits,
       count(DISTINCT ip) AS visitors
FROM v WHERE ms IS NOT NULL GROUP BY 1, 2
"""
