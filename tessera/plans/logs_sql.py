"""Reference SQL (DuckDB dialect) for the log jobs, over views ``access_log``, ``ip_ranges``, ``traffic_lines``."""

_IP_RE = "'^([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})$'"


def _ip_number(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    parts = [f"CAST(regexp_extract({t}, {_IP_RE}, {i}) AS BIGINT)" for i in range(1, 5)]
    ok = f"regexp_matches({t}, {_IP_RE})"
    return (f"CASE WHEN {ok} AND {parts[0]} <= 255 AND {parts[1]} <= 255 AND {parts[2]} <= 255 "
            f"AND {parts[3]} <= 255 THEN {parts[0]} * 16777216 + {parts[1]} * 65536 + {parts[2]} * 256 "
            f"+ {parts[3]} END")


_PROVINCE = """(SELECT province FROM ip_ranges r WHERE r.lo <= v.ipn AND v.ipn <= r.hi ORDER BY r.lo DESC LIMIT 1)"""

VISITS_BY_PROVINCE = f"""
WITH v AS (SELECT {_ip_number('ip')} AS ipn FROM access_log),
p AS (SELECT coalesce({_PROVINCE}, '未知') AS province FROM v)
SELECT province, count(*) AS n FROM p GROUP BY province
"""

IP_RANGE_MATCHES = f"""
WITH v AS (SELECT ts, ip, {_ip_number('ip')} AS ip_number FROM access_log)
SELECT v.ts, v.ip, v.ip_number, r.lo, r.hi, r.province
FROM v LEFT JOIN ip_ranges r ON r.lo <= v.ip_number AND v.ip_number <= r.hi
"""

PADDED_ADDRESSES = """
SELECT ts, ip, array_to_string(list_transform(string_split(ip, '.'), lambda x: right('000' || x, 3)), '.') AS ip_padded
FROM access_log
"""

_PAGES = """pages AS (SELECT split_part(string_split(url, '//')[-1], '.', 1) AS course,
                      string_split(url, '/')[-1] AS teacher FROM access_log WHERE url IS NOT NULL),
c AS (SELECT course, teacher, count(*) AS visits FROM pages GROUP BY course, teacher)"""

TOP_TEACHERS = f"""
WITH {_PAGES}
SELECT course, teacher, visits,
       CAST(row_number() OVER (PARTITION BY course ORDER BY visits DESC, teacher COLLATE "C") AS INTEGER) AS rank
FROM c QUALIFY rank <= 1
"""

TEACHER_VISIT_RANKS = f"""
WITH {_PAGES}
SELECT course, teacher, visits,
       CAST(row_number() OVER (PARTITION BY course ORDER BY visits DESC, teacher COLLATE "C") AS INTEGER) AS group_rank,
       row_number() OVER (ORDER BY visits DESC, course COLLATE "C", teacher COLLATE "C") AS global_rank
FROM c
"""

PROVINCE_TOP_COURSES = f"""
WITH v AS (SELECT {_ip_number('ip')} AS ipn, split_part(string_split(url, '//')[-1], '.', 1) AS course
           FROM access_log WHERE url IS NOT NULL),
p AS (SELECT coalesce({_PROVINCE}, '未知') AS province, course FROM v),
c AS (SELECT province, course, count(*) AS visits FROM p GROUP BY province, course)
SELECT province, course, visits,
       CAST(row_number() OVER (PARTITION BY province ORDER BY visits DESC, course COLLATE "C") AS INTEGER) AS rank
FROM c QUALIFY rank <= 3
"""

_TRAFFIC = """f AS (SELECT string_split(line, chr(9)) AS f FROM traffic_lines),
p AS (SELECT f[2] AS phone, f[4] AS ip, len(f) AS n, f[-3] AS up, f[-2] AS down FROM f),
ok AS (SELECT phone, ip, TRY_CAST(up AS BIGINT) AS upload, TRY_CAST(down AS BIGINT) AS download FROM p
       WHERE n >= 5 AND regexp_matches(up, '^[0-9]+$') AND regexp_matches(down, '^[0-9]+$')
         AND TRY_CAST(up AS BIGINT) IS NOT NULL AND TRY_CAST(down AS BIGINT) IS NOT NULL)"""

TRAFFIC_TOTALS = f"""
WITH {_TRAFFIC}
SELECT phone, sum(upload)::BIGINT AS upload, sum(download)::BIGINT AS download,
       (sum(upload) + sum(download))::BIGINT AS total FROM ok GROUP BY phone
"""

TRAFFIC_BY_PROVINCE = f"""
WITH {_TRAFFIC}, v AS (SELECT {_ip_number('ip')} AS ipn, upload, download FROM ok),
pv AS (SELECT coalesce({_PROVINCE}, '未知') AS province, upload, download FROM v)
SELECT province, sum(upload)::BIGINT AS upload, sum(download)::BIGINT AS download,
       (sum(upload) + sum(download))::BIGINT AS total FROM pv GROUP BY province
"""

TRAFFIC_LINE_PROFILE = """
WITH t AS (SELECT line, regexp_replace(line, '\\t+$', '') AS s FROM traffic_lines)
SELECT count(*) AS lines,
       coalesce(sum(CASE WHEN line = '' THEN 1 WHEN s = '' THEN 0 ELSE len(string_split(s, chr(9))) END), 0)::BIGINT AS fields
FROM t
"""

VISITOR_SESSIONS = """
WITH parsed AS (
  SELECT *, string_split(regexp_replace(ip, '^\\s+|\\s+$', '', 'g'), '.') AS parts FROM access_log),
visits AS (
  SELECT array_to_string(list_transform(parts, lambda x: lpad(x, 3, '0')), '.') AS visitor, ts, url, bytes
  FROM parsed
  WHERE len(parts) = 4 AND len(list_filter(parts, lambda x: regexp_full_match(x, '[0-9]{1,3}')
                                                    AND TRY_CAST(x AS INT) <= 255)) = 4),
marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS first
  FROM visits WINDOW w AS (PARTITION BY visitor ORDER BY ts)),
numbered AS (
  SELECT *, sum(first) OVER (PARTITION BY visitor ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT visitor, min(ts) AS session_start, max(ts) AS session_end, count(*) AS visits,
       count(DISTINCT url) AS pages, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM numbered GROUP BY visitor, session
"""

VISIT_PHONES = f"""
WITH f AS (SELECT string_split(line, chr(9)) AS f FROM traffic_lines),
seen AS (
  SELECT {_ip_number('f[4]')} AS address, TRY_CAST(f[1] AS BIGINT) AS ms, min(f[2]) AS phone FROM f
  WHERE len(f) = 11 AND len(list_filter([f[1], f[7], f[8], f[9], f[10]], lambda x: regexp_full_match(x, '[0-9]+')
                                                                   AND TRY_CAST(x AS BIGINT) IS NOT NULL)) = 5
  GROUP BY ALL),
visits AS (SELECT ts, ip, url, {_ip_number('ip')} AS address, epoch_ms(ts) AS ms FROM access_log)
SELECT v.ts, v.ip, v.url, s.phone, s.ms AS seen_ms
FROM visits v ASOF LEFT JOIN seen s ON v.address = s.address AND v.ms >= s.ms
"""

SITE_OUTAGES = """
WITH moments AS (
  SELECT ts, bool_or(status < 500) AS works FROM access_log GROUP BY ts),
numbered AS (SELECT *, count(*) FILTER (works) OVER (ORDER BY ts) AS stretch FROM moments),
ends AS (SELECT stretch - 1 AS stretch, ts AS recovered FROM numbered WHERE works)
SELECT min(ts) AS outage_start, max(ts) AS outage_end, count(*) AS failures, count(DISTINCT ip) AS visitors, any_value(recovered) AS recovered
FROM access_log JOIN numbered USING (ts) LEFT JOIN ends USING (stretch)
WHERE NOT works GROUP BY stretch HAVING count(*) >= 3
"""
