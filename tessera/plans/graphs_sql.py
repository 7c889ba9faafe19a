"""Reference SQL (DuckDB dialect) for the follow-graph jobs, over a view ``follows``."""

_EDGES = """e AS (SELECT DISTINCT person, friend FROM (
    SELECT person, unnest(list_filter(list_transform(string_split(friends, ','),
           lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '')) AS friend FROM follows))"""

COMMON_FRIENDS = f"""
WITH {_EDGES}
SELECT a.person AS user_a, b.person AS user_b,
       array_to_string(list_sort(list(a.friend COLLATE "C")), ',') AS common
FROM e a JOIN e b ON a.friend = b.friend AND a.person COLLATE "C" < b.person COLLATE "C"
GROUP BY a.person, b.person
"""

MUTUAL_FOLLOWS = f"""
WITH {_EDGES}
SELECT a.person AS user_a, a.friend AS user_b FROM e a JOIN e b ON a.person = b.friend AND a.friend = b.person
WHERE a.person COLLATE "C" < a.friend COLLATE "C"
"""

FOLLOW_SUGGESTIONS = """
WITH edges AS (
  SELECT DISTINCT person, friend FROM (
    SELECT person, regexp_replace(unnest(string_split(friends, ',')), '^\\s+|\\s+$', '', 'g') AS friend
    FROM follows) WHERE friend <> ''),
found AS (
  SELECT a.person, b.friend AS suggestion, count(*) AS n
  FROM edges a JOIN edges b ON a.friend = b.person
  WHERE b.friend <> a.person AND (a.person, b.friend) NOT IN (SELECT (person, friend) FROM edges)
  GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY person ORDER BY n DESC, suggestion) AS rank
FROM found QUALIFY rank <= 10
"""

FOLLOW_CIRCLES = f"""
WITH RECURSIVE {_EDGES},
f AS (SELECT a.person, a.friend FROM e a JOIN e b ON a.person = b.friend AND a.friend = b.person WHERE a.person <> a.friend),
reached AS (SELECT person, friend AS other FROM f UNION SELECT r.person, f.friend FROM reached r JOIN f ON r.other = f.person)
SELECT person AS handle, min(other) AS circle, count(*) AS size, (SELECT count(*) FROM f WHERE f.person = r.person) AS friends
FROM reached r GROUP BY person
"""
