import random

import pytest
from tessera.plans import movies
from tessera.plans import movies_sql as q
from tests.oracle import assert_same

CASES = [
    (movies.run_most_rated, q.MOST_RATED),
    (movies.run_best_by_gender, q.BEST_BY_GENDER),
    (movies.run_best_with_support, q.BEST_WITH_SUPPORT),
    (movies.run_most_rated_by_gender, q.MOST_RATED_BY_GENDER),
    (movies.run_cohort_most_rated, q.COHORT_MOST_RATED),
    (movies.run_cohort_best, q.COHORT_BEST),
    (movies.run_rating_by_age, q.RATING_BY_AGE),
    (movies.run_top_rater_favourites, q.TOP_RATER_FAVOURITES),
    (movies.run_top_rater_consensus, q.TOP_RATER_CONSENSUS),
    (movies.run_best_year, q.BEST_YEAR),
    (movies.run_best_in_year_genre, q.BEST_IN_YEAR_GENRE),
    (movies.run_best_per_genre, q.BEST_PER_GENRE),
    (movies.run_best_genre_per_year, q.BEST_GENRE_PER_YEAR),
    (movies.run_rating_coverage, q.RATING_COVERAGE),
    (movies.run_ratings_orphans, q.RATINGS_ORPHANS),
    (movies.run_genre_year_grid, q.GENRE_YEAR_GRID),
    (movies.run_geometric_mean_by_movie, q.GEOMETRIC_MEAN_BY_MOVIE),
    (movies.run_global_summary, q.GLOBAL_SUMMARY),
    (movies.run_tables_load, q.TABLES_LOAD),
    (movies.run_top_users, q.TOP_USERS),
    (movies.run_rater_profiles, q.RATER_PROFILES),
    (movies.run_rater_retention, q.RATER_RETENTION),
    (movies.run_ratings_cogroup, q.RATINGS_COGROUP),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_predictions_beat_the_mean_and_see_no_later_rating(spark, sf001):
    from pyspark.sql import functions as F
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    cutoff = 1_025_481_600
    mean = ratings.where(F.col("ts") < cutoff).agg(F.avg("rating")).first()[0]
    error = lambda guess: F.sqrt(F.avg((F.col("rating") - guess) ** 2))
    got = movies.rating_predictions(ratings)
    model, plain = got.agg(error(F.col("prediction")), error(F.lit(mean))).first()
    assert model < 0.95 * plain
    changed = ratings.withColumn("rating", F.when(F.col("ts") < cutoff, F.col("rating"))
                                 .when(F.col("rating").isNotNull(), 1.0))
    keys = ["user_id", "movie_id", "ts", F.round("prediction", 9)]
    assert movies.rating_predictions(changed).select(keys).exceptAll(got.select(keys).distinct()).isEmpty()
    alone = movies.rating_predictions(ratings.where(F.col("ts") >= cutoff))
    assert alone.where("prediction IS NOT NULL").isEmpty() and not alone.isEmpty()


def test_also_liked_equals_brute_force(spark):
    rnd = random.Random(4)
    rows = [(rnd.randrange(40), rnd.randrange(12), rnd.choice([1.0, 4.0, 5.0, 4.5, None, float("nan")]), 1) for _ in range(500)]
    fans = {m: {u for u, x, r, _ in rows if x == m and r is not None and r >= 4} for m in range(12)}
    want = set()
    for m in fans:
        found = [(-len(fans[m] & fans[o]) / len(fans[m] | fans[o]), o) for o in fans if o != m and len(fans[m] & fans[o]) >= 5]
        want |= {(m, o, f"T{o}" if o else None, len(fans[m] & fans[o]), -s, rank) for rank, (s, o) in enumerate(sorted(found)[:3], 1)}
    titles = spark.createDataFrame([(m, f"T{m}") for m in range(1, 12)], "movie_id long, title string")
    got = movies.also_liked(spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long"), titles, k=3).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 12
