"""Reference SQL (DuckDB dialect) for the score-sheet jobs, over a view ``score_sheets``."""

_SCORES = "s AS (SELECT course, student, unnest(scores) AS score FROM score_sheets), e AS (SELECT * FROM s WHERE score IS NOT NULL)"

COURSE_STATS = f"""
WITH {_SCORES}
SELECT course, max(score) AS max_score, min(score) AS min_score, avg(score) AS avg_score, count(*) AS n
FROM e GROUP BY course
"""

COURSE_SCORE_GROUPS = f"""
WITH {_SCORES}, d AS (SELECT DISTINCT course, score, student FROM e)
SELECT course, score, count(*) AS n, array_to_string(list_sort(list(student COLLATE "C")), ',') AS students
FROM d GROUP BY course, score
"""

COURSE_RANKED_MEANS = """
WITH m AS (SELECT course, student,
                  list_avg(list_filter(scores, lambda x: x IS NOT NULL)) AS avg_score FROM score_sheets)
SELECT course, student, avg_score,
       CAST(row_number() OVER (PARTITION BY course ORDER BY avg_score DESC NULLS LAST, student COLLATE "C") AS INTEGER) AS rank
FROM m
"""
