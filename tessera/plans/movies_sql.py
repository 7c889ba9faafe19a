"""Reference SQL (DuckDB dialect) for the movie-rating jobs, over views named after the tables.

Each constant states what one job returns; tests run it in DuckDB and compare
with the Spark job.
"""

_GENDER = "upper(regexp_replace(gender, '^\\s+|\\s+$', '', 'g'))"
_YEAR = ("CASE WHEN regexp_matches(title, '\\(([^()]*)\\)[^()]*$') AND "
         "regexp_matches(regexp_extract(title, '\\(([^()]*)\\)[^()]*$', 1), '^[0-9]{4}$') "
         "THEN CAST(regexp_extract(title, '\\(([^()]*)\\)[^()]*$', 1) AS INTEGER) END")

MOST_RATED = """
WITH c AS (SELECT movie_id, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id),
cut AS (SELECT movie_id, n, row_number() OVER (ORDER BY n DESC, movie_id) AS rank FROM c
        QUALIFY rank <= 10)
SELECT cut.movie_id, m.title, cut.n, CAST(cut.rank AS INTEGER) AS rank
FROM cut JOIN movies m USING (movie_id)
"""

BEST_BY_GENDER = f"""
WITH j AS (SELECT {_GENDER} AS gender, r.movie_id, r.rating FROM ratings r JOIN raters u USING (user_id)
           WHERE r.rating IS NOT NULL AND {_GENDER} IN ('M', 'F')),
a AS (SELECT gender, movie_id, avg(rating) AS avg_rating FROM j GROUP BY gender, movie_id),
k AS (SELECT a.*, m.title FROM a JOIN movies m USING (movie_id))
SELECT gender, movie_id, title, avg_rating,
       CAST(row_number() OVER (PARTITION BY gender ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS rank
FROM k QUALIFY rank <= 100
"""

MOST_RATED_BY_GENDER = f"""
WITH j AS (SELECT {_GENDER} AS gender, r.movie_id FROM ratings r JOIN raters u USING (user_id)
           WHERE r.rating IS NOT NULL AND {_GENDER} IN ('M', 'F')),
a AS (SELECT gender, movie_id, count(*) AS n FROM j GROUP BY gender, movie_id),
k AS (SELECT a.*, m.title FROM a JOIN movies m USING (movie_id))
SELECT gender, movie_id, title, n,
       CAST(row_number() OVER (PARTITION BY gender ORDER BY n DESC, movie_id) AS INTEGER) AS rank
FROM k QUALIFY rank <= 10
"""

BEST_WITH_SUPPORT = f"""
WITH j AS (SELECT r.movie_id, r.rating FROM ratings r JOIN raters u USING (user_id)
           WHERE r.rating IS NOT NULL AND {_GENDER} = 'M'),
a AS (SELECT movie_id, avg(rating) AS avg_rating, sum(rating) AS s FROM j GROUP BY movie_id HAVING sum(rating) >= 50),
cut AS (SELECT movie_id, avg_rating, row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS rank
        FROM a QUALIFY rank <= 10)
SELECT cut.movie_id, m.title, cut.avg_rating, CAST(cut.rank AS INTEGER) AS rank
FROM cut JOIN movies m USING (movie_id)
"""

_COHORT = f"SELECT user_id FROM raters WHERE {_GENDER} = 'M' AND age BETWEEN 18 AND 24"

COHORT_MOST_RATED = f"""
WITH c AS (SELECT r.movie_id, count(*) AS n FROM ratings r
           WHERE r.rating IS NOT NULL AND r.user_id IN ({_COHORT})
             AND r.movie_id IN (SELECT movie_id FROM movies) GROUP BY r.movie_id)
SELECT c.movie_id, m.title, c.n,
       CAST(row_number() OVER (ORDER BY c.n DESC, c.movie_id) AS INTEGER) AS rank
FROM c JOIN movies m USING (movie_id) QUALIFY rank <= 10
"""

COHORT_BEST = f"""
WITH c AS (SELECT movie_id, avg(rating) AS avg_rating FROM ratings
           WHERE rating IS NOT NULL AND user_id IN ({_COHORT}) GROUP BY movie_id)
SELECT movie_id, avg_rating,
       CAST(row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS rank
FROM c QUALIFY rank <= 10
"""

RATING_BY_AGE = """
SELECT u.age, avg(r.rating) AS avg_rating FROM ratings r JOIN raters u USING (user_id)
WHERE r.movie_id = 2116 AND r.rating IS NOT NULL AND u.age IS NOT NULL GROUP BY u.age
"""

_TOP_RATER = f"""
SELECT r.user_id FROM ratings r
WHERE r.rating IS NOT NULL AND r.user_id IN (SELECT user_id FROM raters WHERE {_GENDER} = 'F')
GROUP BY r.user_id ORDER BY count(*) DESC, r.user_id LIMIT 1
"""

TOP_RATER_FAVOURITES = f"""
WITH own AS (SELECT r.user_id, r.movie_id, m.title, r.rating, r.ts FROM ratings r JOIN movies m USING (movie_id)
             WHERE r.rating IS NOT NULL AND r.user_id = ({_TOP_RATER}))
SELECT user_id, movie_id, title, rating,
       CAST(row_number() OVER (ORDER BY rating DESC, movie_id, ts) AS INTEGER) AS rank
FROM own QUALIFY rank <= 100
"""

TOP_RATER_CONSENSUS = f"""
WITH own AS (SELECT movie_id, max(rating) AS best FROM ratings
             WHERE rating IS NOT NULL AND user_id = ({_TOP_RATER}) GROUP BY movie_id),
picks AS (SELECT movie_id FROM own ORDER BY best DESC, movie_id LIMIT 10)
SELECT movie_id, avg(rating) AS avg_rating FROM ratings
WHERE rating IS NOT NULL AND movie_id IN (SELECT movie_id FROM picks) GROUP BY movie_id
"""

_MEANS = f"""
means AS (SELECT m.movie_id, m.title, m.genres, {_YEAR} AS year, avg(r.rating) AS avg_rating,
                 sum(r.rating) AS s, count(r.rating) AS c
          FROM ratings r JOIN movies m USING (movie_id) WHERE r.rating IS NOT NULL
          GROUP BY m.movie_id, m.title, m.genres)
"""

BEST_YEAR = f"""
WITH {_MEANS},
win AS (SELECT year FROM means WHERE year IS NOT NULL GROUP BY year
        ORDER BY count(*) FILTER (WHERE avg_rating >= 4.0) DESC, year LIMIT 1)
SELECT movie_id, title, year, avg_rating,
       CAST(row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS rank
FROM means WHERE year = (SELECT year FROM win) QUALIFY rank <= 10
"""

BEST_IN_YEAR_GENRE = f"""
WITH {_MEANS}
SELECT movie_id, title, avg_rating,
       CAST(row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS rank
FROM means WHERE year = 1997 AND list_contains(string_split(genres, '|'), 'Comedy')
QUALIFY rank <= 10
"""

_GENRES = "list_distinct(list_filter(string_split(genres, '|'), lambda x: x <> ''))"

BEST_PER_GENRE = f"""
WITH {_MEANS},
g AS (SELECT movie_id, title, avg_rating, unnest({_GENRES}) AS genre FROM means WHERE genres IS NOT NULL)
SELECT genre, movie_id, title, avg_rating,
       CAST(row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS rank
FROM g QUALIFY rank <= 5
"""

BEST_GENRE_PER_YEAR = f"""
WITH {_MEANS},
g AS (SELECT year, s, c, unnest({_GENRES}) AS genre FROM means WHERE year IS NOT NULL AND genres IS NOT NULL),
p AS (SELECT year, genre, sum(s) / sum(c) AS avg_rating FROM g GROUP BY year, genre)
SELECT year, genre, avg_rating FROM p
QUALIFY row_number() OVER (PARTITION BY year ORDER BY avg_rating DESC, genre COLLATE "C") = 1
"""

RATING_COVERAGE = """
WITH c AS (SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id)
SELECT coalesce(c.movie_id, m.movie_id) AS movie_id, m.title, coalesce(c.n, 0) AS n,
       m.movie_id IS NOT NULL AS in_catalog
FROM c FULL OUTER JOIN movies m ON c.movie_id = m.movie_id
"""

RATINGS_ORPHANS = """
SELECT r.user_id, r.movie_id, r.rating, r.ts,
       CASE WHEN u.user_id IS NULL AND m.movie_id IS NULL THEN 'both'
            WHEN u.user_id IS NULL THEN 'user' ELSE 'movie' END AS reason
FROM ratings r LEFT JOIN raters u ON r.user_id = u.user_id LEFT JOIN movies m ON r.movie_id = m.movie_id
WHERE u.user_id IS NULL OR m.movie_id IS NULL
"""

GENRE_YEAR_GRID = f"""
WITH items AS (SELECT movie_id, {_YEAR} AS year, unnest({_GENRES}) AS genre FROM movies WHERE genres IS NOT NULL),
gs AS (SELECT DISTINCT genre FROM items),
ys AS (SELECT DISTINCT {_YEAR} AS year FROM movies WHERE {_YEAR} IS NOT NULL),
c AS (SELECT genre, year, count(DISTINCT movie_id) AS n FROM items WHERE year IS NOT NULL GROUP BY genre, year)
SELECT gs.genre, ys.year, coalesce(c.n, 0) AS movies
FROM gs CROSS JOIN ys LEFT JOIN c ON c.genre = gs.genre AND c.year = ys.year
"""

GEOMETRIC_MEAN_BY_MOVIE = """
SELECT movie_id,
  CASE WHEN count(rating) = 0 THEN NULL
       WHEN count(rating) FILTER (WHERE rating = 0) > 0 THEN 0.0
       WHEN count(rating) > 1 AND count(rating) FILTER (WHERE rating < 0) % 2 = 1 THEN 'NaN'::DOUBLE
       ELSE exp(avg(ln(abs(CASE WHEN rating <> 0 THEN rating END)))) END AS geo_mean
FROM ratings GROUP BY movie_id
"""

GLOBAL_SUMMARY = """
SELECT sum(rating) AS total, count(rating) AS n, avg(rating) AS mean FROM ratings
"""

TABLES_LOAD = """
SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings
WHERE rating IN (1, 2, 3, 4, 5) AND user_id IN (SELECT user_id FROM raters)
  AND movie_id IN (SELECT movie_id FROM movies)
"""

RATINGS_COGROUP = """
WITH ids AS (SELECT movie_id FROM ratings UNION SELECT movie_id FROM movies),
r AS (SELECT movie_id, list_sort(list(rating)) AS ratings FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id),
t AS (SELECT movie_id, list_sort(list(title)) AS titles FROM movies GROUP BY movie_id)
SELECT ids.movie_id, coalesce(r.ratings, []::DOUBLE[]) AS ratings, coalesce(t.titles, []::VARCHAR[]) AS titles
FROM ids LEFT JOIN r USING (movie_id) LEFT JOIN t USING (movie_id)
"""

TOP_USERS = """
WITH per_user AS (
  SELECT upper(regexp_replace(u.gender, '^\\s+|\\s+$', '', 'g')) AS gender, u.user_id,
         count(*) AS n, avg(r.rating) AS avg_rating
  FROM ratings r JOIN raters u USING (user_id) WHERE r.rating IS NOT NULL GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY gender ORDER BY n DESC, user_id) AS rank
FROM per_user WHERE gender IN ('M', 'F') QUALIFY rank <= 10
"""

RATER_PROFILES = """
WITH r AS (SELECT * FROM ratings WHERE rating IS NOT NULL),
genres AS (
  SELECT movie_id, unnest(list_distinct(list_filter(string_split(genres, '|'), lambda x: x <> ''))) AS genre
  FROM movies),
favourite AS (
  SELECT user_id, genre FROM r JOIN genres USING (movie_id) GROUP BY user_id, genre
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1)
SELECT u.user_id, count(r.rating) AS n, count(DISTINCT r.movie_id) AS movies, avg(r.rating) AS avg_rating,
       min(r.ts) AS first_ts, max(r.ts) AS last_ts, any_value(f.genre) AS top_genre
FROM raters u LEFT JOIN r USING (user_id) LEFT JOIN favourite f USING (user_id) GROUP BY u.user_id
"""

RATER_RETENTION = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month
  FROM ratings WHERE user_id IS NOT NULL AND ts IS NOT NULL),
began AS (SELECT user_id, min(month) AS cohort FROM active GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM began GROUP BY cohort)
SELECT cohort, month, cohort_size, count(*) AS active, count(*) / cohort_size AS share
FROM active JOIN began USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_size
"""
