"""Reference SQL (DuckDB dialect) for the job-ad jobs, over a view named ``postings``."""

_ADS = "ads AS (SELECT DISTINCT ON (posting_id) * FROM postings)"
_SAL = "regexp_replace(salary, '^\\s+|\\s+$', '', 'g')"
_OK = f"regexp_matches({_SAL}, '^[0-9]+[kK]-[0-9]+[kK]$')"
_MIN = f"CASE WHEN {_OK} THEN CAST(regexp_extract({_SAL}, '^([0-9]+)', 1) AS BIGINT) * 1000 END"
_MAX = f"CASE WHEN {_OK} THEN CAST(regexp_extract({_SAL}, '-([0-9]+)', 1) AS BIGINT) * 1000 END"
_BIG = ("(strpos(lower(job), '大数据') > 0 OR strpos(lower(job), 'hadoop') > 0 "
        "OR strpos(lower(job), 'spark') > 0)")
_ITEMS = ("list_filter(list_transform(string_split(tag, ','), "
          "lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '')")
# Distinct items in first-seen order: keep an item where it first occurs.
_TAGS = f"list_filter({_ITEMS}, lambda x, i: list_position({_ITEMS}, x) = i)"

BY_LOCATION = f"""
WITH {_ADS}, c AS (SELECT regexp_replace(addr, '^\\s+|\\s+$', '', 'g') AS addr, count(*) AS n FROM ads GROUP BY 1)
SELECT addr, n, CAST(row_number() OVER (ORDER BY n DESC, addr COLLATE "C") AS INTEGER) AS rank
FROM c QUALIFY rank <= 10
"""

SALARY_BY_PROFILE = f"""
WITH {_ADS}, s AS (SELECT edu, exp, {_MIN} AS lo, {_MAX} AS hi FROM ads)
SELECT edu, exp, avg(lo) AS avg_min, avg(hi) AS avg_max, count(*) AS n FROM s WHERE lo IS NOT NULL GROUP BY edu, exp
"""

EDUCATION_SHARE = f"""
WITH {_ADS}, m AS (SELECT edu FROM ads WHERE {_BIG}), c AS (SELECT edu, count(*) AS n FROM m GROUP BY edu)
SELECT edu, n, n / (SELECT sum(n) FROM c) AS share FROM c
"""

SALARY_BY_FUNDING = f"""
WITH {_ADS}, s AS (SELECT edu, exp, level, {_MIN} AS lo, {_MAX} AS hi FROM ads)
SELECT edu, exp, level, avg(lo) / 1000 AS avg_min_k, avg(hi) / 1000 AS avg_max_k FROM s
WHERE lo IS NOT NULL GROUP BY edu, exp, level
"""

FUNDING_SALARY_GAP = f"""
WITH {_ADS}, s AS (SELECT edu, exp, level, {_MIN} AS lo, {_MAX} AS hi FROM ads WHERE {_BIG} AND level IS NOT NULL),
m AS (SELECT edu, exp, level, CAST(floor(sum(lo) / count(*)) AS BIGINT) AS mn, CAST(floor(sum(hi) / count(*)) AS BIGINT) AS mx
      FROM s WHERE lo IS NOT NULL GROUP BY edu, exp, level)
SELECT a.edu, a.exp, a.level AS level_a, b.level AS level_b, b.mn - a.mn AS min_gap, b.mx - a.mx AS max_gap
FROM m a JOIN m b ON a.edu IS NOT DISTINCT FROM b.edu AND a.exp IS NOT DISTINCT FROM b.exp
 AND a.level COLLATE "C" < b.level COLLATE "C"
"""

_TAGGED = f"t AS (SELECT posting_id, company, {_MIN} AS lo, {_MAX} AS hi, unnest({_TAGS}) AS tag FROM ads WHERE tag IS NOT NULL)"

TOP_TAGS = f"""
WITH {_ADS}, {_TAGGED}, c AS (SELECT tag, count(*) AS postings, count(DISTINCT company) AS companies FROM t GROUP BY tag)
SELECT tag, postings, companies, CAST(row_number() OVER (ORDER BY postings DESC, tag COLLATE "C") AS INTEGER) AS rank
FROM c QUALIFY rank <= 50
"""

TAG_SALARY_STATS = f"""
WITH {_ADS}, {_TAGGED}
SELECT tag, count(*) AS postings, avg(lo) AS avg_min, avg(hi) AS avg_max FROM t WHERE lo IS NOT NULL GROUP BY tag
"""

LOAD = f"""
WITH {_ADS}
SELECT posting_id, job, regexp_replace(addr, '^\\s+|\\s+$', '', 'g') AS addr,
       coalesce({_TAGS}, []::VARCHAR[]) AS tags, company,
       CAST({_MIN} AS INTEGER) AS salary_min, CAST({_MAX} AS INTEGER) AS salary_max, edu, exp, type, level
FROM ads
"""
