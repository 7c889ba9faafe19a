"""Movie-rating analyses over ``raters``, ``movies`` and ``ratings``.

Conventions shared by every job here:

* a rating counts only when it is not NULL; repeated rows each count;
* gender is compared after trimming white space and upper-casing;
* ties are broken by the smaller ``movie_id`` (or the smaller key named in
  the job), so every result is deterministic;
* aggregation happens before joining titles wherever the result allows, so
  the joins see one row per movie instead of one row per rating.

Dimension tables (raters, movies) join without hints: Spark broadcasts them
within its own size limit, and otherwise shuffles and splits skewed keys such as
the one very active rater.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.catalog import genre_list, title_year
from tessera.functions.text import strip_ws
from tessera.operators.aggregates import geometric_mean, register_geometric_mean
from tessera.operators.joins import join_pairs
from tessera.operators.ranking import top_k, top_n_per_group
from tessera.operators.sampling import sample_distinct
from tessera.session import work_dir
from tessera.sources.io import write_observed
from tessera.sources.tables import table

def rated(ratings: DataFrame) -> DataFrame:
    """Ratings rows that carry a rating."""
    return ratings.where(F.col("rating").isNotNull())


def norm_gender(col: str = "gender"):
    return F.upper(strip_ws(F.col(col)))


def raters_by_gender(raters: DataFrame, genders=("M", "F")) -> DataFrame:
    """``user_id, gender`` for raters whose normalised gender is one of ``genders``."""
    g = norm_gender()
    return raters.where(g.isin(list(genders))).select("user_id", g.alias("gender"))


def movie_means(ratings: DataFrame) -> DataFrame:
    """Mean, sum and count of the non-NULL ratings of each movie."""
    return rated(ratings).groupBy("movie_id").agg(
        F.avg("rating").alias("avg_rating"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("n"))


# ---------------------------------------------------------------- rankings


def most_rated(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The k movies with most ratings, cut before the titles are attached.

    A cut movie missing from the catalogue is dropped afterwards, leaving a
    gap in ``rank``.
    """
    counts = rated(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    cut = top_k(counts, [F.col("n").desc(), F.col("movie_id")], k)
    return (F.broadcast(cut).join(movies.select("movie_id", "title"), "movie_id")
            .select("movie_id", "title", "n", F.col("rank").cast("int")))


def best_by_gender(ratings: DataFrame, raters: DataFrame, movies: DataFrame,
                   k: int = 100) -> DataFrame:
    """Per gender, the k movies with the highest mean rating (no minimum support)."""
    joined = rated(ratings).join(raters_by_gender(raters), "user_id")
    means = joined.groupBy("gender", "movie_id").agg(F.avg("rating").alias("avg_rating"))
    known = means.join(movies.select("movie_id", "title"), "movie_id")
    ranked = top_n_per_group(known, ["gender"],
                             [F.col("avg_rating").desc(), F.col("movie_id")], k)
    return ranked.select("gender", "movie_id", "title", "avg_rating",
                         F.col("rank").cast("int"))


def most_rated_by_gender(ratings: DataFrame, raters: DataFrame, movies: DataFrame,
                         k: int = 10) -> DataFrame:
    """Per gender, the k movies rated most often by raters of that gender."""
    joined = rated(ratings).join(raters_by_gender(raters), "user_id")
    counts = joined.groupBy("gender", "movie_id").agg(F.count(F.lit(1)).alias("n"))
    known = counts.join(movies.select("movie_id", "title"), "movie_id")
    ranked = top_n_per_group(known, ["gender"], [F.col("n").desc(), F.col("movie_id")], k)
    return ranked.select("gender", "movie_id", "title", "n", F.col("rank").cast("int"))


def best_with_support(ratings: DataFrame, raters: DataFrame, movies: DataFrame,
                      gender: str = "M", min_sum: float = 50, k: int = 10) -> DataFrame:
    """Highest mean among one gender's ratings, for movies whose rating **sum** reaches ``min_sum``."""
    joined = rated(ratings).join(raters_by_gender(raters, (gender,)), "user_id")
    stats = joined.groupBy("movie_id").agg(F.avg("rating").alias("avg_rating"),
                                           F.sum("rating").alias("support"))
    cut = top_k(stats.where(F.col("support") >= min_sum),
                [F.col("avg_rating").desc(), F.col("movie_id")], k)
    return (F.broadcast(cut).join(movies.select("movie_id", "title"), "movie_id")
            .select("movie_id", "title", "avg_rating", F.col("rank").cast("int")))


def cohort(raters: DataFrame, gender: str, age_lo: int, age_hi: int) -> DataFrame:
    """``user_id`` of raters of one gender with ``age_lo <= age <= age_hi``."""
    return raters.where((norm_gender() == gender)
                        & F.col("age").between(age_lo, age_hi)).select("user_id")


def cohort_most_rated(ratings: DataFrame, raters: DataFrame, movies: DataFrame,
                      gender: str = "M", age_lo: int = 18, age_hi: int = 24,
                      k: int = 10) -> DataFrame:
    """The k movies rated most often by a gender and age cohort (bounds inclusive)."""
    members = rated(ratings).join(cohort(raters, gender, age_lo, age_hi), "user_id",
                                  "left_semi")
    counts = members.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    known = counts.join(movies.select("movie_id", "title"), "movie_id")
    return (top_k(known, [F.col("n").desc(), F.col("movie_id")], k)
            .select("movie_id", "title", "n", F.col("rank").cast("int")))


def cohort_best(ratings: DataFrame, raters: DataFrame, gender: str = "M",
                age_lo: int = 18, age_hi: int = 24, k: int = 10) -> DataFrame:
    """The k movies with the highest mean rating from a gender and age cohort."""
    members = rated(ratings).join(cohort(raters, gender, age_lo, age_hi), "user_id",
                                  "left_semi")
    means = members.groupBy("movie_id").agg(F.avg("rating").alias("avg_rating"))
    return (top_k(means, [F.col("avg_rating").desc(), F.col("movie_id")], k)
            .select("movie_id", "avg_rating", F.col("rank").cast("int")))


def rating_by_age(ratings: DataFrame, raters: DataFrame, movie_id: int = 2116) -> DataFrame:
    """Mean rating of one movie per age band of its raters."""
    one = rated(ratings).where(F.col("movie_id") == movie_id)
    ages = raters.where(F.col("age").isNotNull()).select("user_id", "age")
    return (one.join(ages, "user_id").groupBy("age")
            .agg(F.avg("rating").alias("avg_rating")))


def top_rater(ratings: DataFrame, raters: DataFrame, gender: str = "F") -> DataFrame:
    """One row: the rater of ``gender`` with most non-NULL ratings (ties: smaller user_id)."""
    counts = rated(ratings).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    candidates = counts.join(raters_by_gender(raters, (gender,)).select("user_id"),
                             "user_id", "left_semi")
    return candidates.orderBy(F.col("n").desc(), F.col("user_id")).limit(1).select("user_id")


def top_rater_favourites(ratings: DataFrame, raters: DataFrame, movies: DataFrame,
                         gender: str = "F", k: int = 100) -> DataFrame:
    """The most active rater's own k highest ratings, with titles."""
    rater = top_rater(ratings, raters, gender)
    own = rated(ratings).join(F.broadcast(rater), "user_id")
    titled = own.join(movies.select("movie_id", "title"), "movie_id")
    ranked = top_k(titled, [F.col("rating").desc(), F.col("movie_id"), F.col("ts")], k)
    return ranked.select("user_id", "movie_id", "title", "rating", F.col("rank").cast("int"))


def top_rater_consensus(ratings: DataFrame, raters: DataFrame, gender: str = "F",
                        k: int = 10) -> DataFrame:
    """Everyone's mean rating of the k movies the most active rater rated highest."""
    rater = top_rater(ratings, raters, gender)
    own = (rated(ratings).join(F.broadcast(rater), "user_id")
           .groupBy("movie_id").agg(F.max("rating").alias("own_best")))
    picks = top_k(own, [F.col("own_best").desc(), F.col("movie_id")], k).select("movie_id")
    return (rated(ratings).join(F.broadcast(picks), "movie_id", "left_semi")
            .groupBy("movie_id").agg(F.avg("rating").alias("avg_rating")))


def _catalogue_means(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per catalogue movie with ratings: title, genres, year and mean rating."""
    cat = movies.select("movie_id", "title", "genres", title_year("title").alias("year"))
    return movie_means(ratings).join(cat, "movie_id")


def best_year(ratings: DataFrame, movies: DataFrame, good: float = 4.0, k: int = 10) -> DataFrame:
    """The year with most movies averaging at least ``good``, and its k best movies."""
    means = _catalogue_means(ratings, movies).where(F.col("year").isNotNull())
    per_year = means.groupBy("year").agg(
        F.count_if(F.col("avg_rating") >= good).alias("good_movies"))
    winner = per_year.orderBy(F.col("good_movies").desc(), F.col("year")).limit(1).select("year")
    of_year = means.join(F.broadcast(winner), "year", "left_semi")
    return (top_k(of_year, [F.col("avg_rating").desc(), F.col("movie_id")], k)
            .select("movie_id", "title", "year", "avg_rating", F.col("rank").cast("int")))


def best_in_year_genre(ratings: DataFrame, movies: DataFrame, year: int = 1997,
                       genre: str = "Comedy", k: int = 10) -> DataFrame:
    """The k best-rated movies of one year carrying one genre (exact, case-sensitive)."""
    chosen = movies.where((title_year("title") == year)
                          & F.array_contains(F.split(F.col("genres"), "\\|", -1), genre))
    means = (rated(ratings).join(chosen.select("movie_id", "title"), "movie_id")
             .groupBy("movie_id", "title").agg(F.avg("rating").alias("avg_rating")))
    return (top_k(means, [F.col("avg_rating").desc(), F.col("movie_id")], k)
            .select("movie_id", "title", "avg_rating", F.col("rank").cast("int")))


def best_per_genre(ratings: DataFrame, movies: DataFrame, k: int = 5) -> DataFrame:
    """Per genre the k movies with the highest mean; a movie competes in each of its genres."""
    means = _catalogue_means(ratings, movies)
    by_genre = means.select("movie_id", "title", "avg_rating",
                            F.explode(genre_list("genres")).alias("genre"))
    ranked = top_n_per_group(by_genre, ["genre"],
                             [F.col("avg_rating").desc(), F.col("movie_id")], k)
    return ranked.select("genre", "movie_id", "title", "avg_rating", F.col("rank").cast("int"))


def best_genre_per_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per year, the genre whose pooled ratings have the highest mean.

    Sums and counts are taken per movie first, then per (year, genre): the
    ratio of sums weighs each rating equally, unlike a mean of movie means.
    """
    means = _catalogue_means(ratings, movies).where(F.col("year").isNotNull())
    pooled = (means.select("year", "rating_sum", "n",
                           F.explode(genre_list("genres")).alias("genre"))
              .groupBy("year", "genre")
              .agg((F.sum("rating_sum") / F.sum("n")).alias("avg_rating")))
    best = top_n_per_group(pooled, ["year"], [F.col("avg_rating").desc(), F.col("genre")], 1)
    return best.select(F.col("year").cast("int"), "genre", "avg_rating")


# ------------------------------------------------------ reconciliation jobs


def ratings_cogroup(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie in either table: its sorted non-NULL ratings and its sorted titles.

    Ratings are first reduced to (movie, rating value, count) so the shuffle
    carries one row per distinct value; each list is rebuilt from the counts.
    """
    value_counts = (rated(ratings).groupBy("movie_id", "rating")
                    .agg(F.count(F.lit(1)).alias("_c")))
    per_movie = value_counts.groupBy("movie_id").agg(
        F.flatten(F.transform(
            F.sort_array(F.collect_list(F.struct("rating", "_c"))),
            lambda s: F.array_repeat(s["rating"], s["_c"].cast("int")))).alias("ratings"))
    titles = movies.groupBy("movie_id").agg(F.sort_array(F.collect_list("title")).alias("titles"))
    empty_d = F.array().cast("array<double>")
    empty_s = F.array().cast("array<string>")
    return (per_movie.join(titles, "movie_id", "full")
            .select("movie_id", F.coalesce("ratings", empty_d).alias("ratings"),
                    F.coalesce("titles", empty_s).alias("titles")))


def rating_coverage(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every movie in the catalogue or the ratings: title, ratings rows, and whether catalogued."""
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    cat = movies.select("movie_id", "title", F.lit(True).alias("_known"))
    return (counts.join(cat, "movie_id", "full")
            .select("movie_id", "title", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.coalesce("_known", F.lit(False)).alias("in_catalog")))


def ratings_orphans(ratings: DataFrame, raters: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings rows naming a user or movie missing from the reference tables, with a reason."""
    users = raters.select("user_id", F.lit(True).alias("_user_ok"))
    films = movies.select("movie_id", F.lit(True).alias("_movie_ok"))
    flagged = (ratings.join(users, "user_id", "left")
               .join(films, "movie_id", "left"))
    u = F.col("_user_ok").isNull()
    m = F.col("_movie_ok").isNull()
    return (flagged.where(u | m)
            .select("user_id", "movie_id", "rating", "ts",
                    F.when(u & m, "both").when(u, "user").otherwise("movie").alias("reason")))


def genre_year_grid(movies: DataFrame) -> DataFrame:
    """Movie count for every (genre, year) pair, zeros included.

    Years have four digits, so all of them fit in one list; each genre unfolds
    the list, and real counts are merged in.
    """
    items = movies.select("movie_id", title_year("title").alias("year"),
                          F.explode(genre_list("genres")).alias("genre"))
    counts = (items.where(F.col("year").isNotNull()).groupBy("genre", "year")
              .agg(F.count_distinct("movie_id").alias("movies")))
    years = movies.agg(F.collect_set(title_year("title")).alias("years")).scalar()
    grid = (items.select("genre").distinct().withColumn("years", years)
            .select("genre", F.explode("years").alias("year")))
    return (grid.join(counts, ["genre", "year"], "left")
            .select("genre", F.col("year").cast("int"),
                    F.coalesce("movies", F.lit(0)).cast("bigint").alias("movies")))


def geometric_mean_by_movie(ratings: DataFrame) -> DataFrame:
    """Geometric mean of each movie's non-NULL ratings (NULL for a movie with none)."""
    return ratings.groupBy("movie_id").agg(geometric_mean("rating").alias("geo_mean"))


def global_summary(ratings: DataFrame) -> DataFrame:
    """One row: total, count and mean of all non-NULL ratings."""
    r = rated(ratings)
    return r.agg(F.sum("rating").alias("total"), F.count("rating").alias("n"),
                  F.avg("rating").alias("mean"))


def top_users(ratings: DataFrame, raters: DataFrame, k: int = 10) -> DataFrame:
    """The k raters of each gender with most ratings (ties: smaller user_id) and their mean rating."""
    active = (rated(ratings).groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"))
              .join(raters_by_gender(raters), "user_id"))
    ranked = top_n_per_group(active, ["gender"], [F.col("n").desc(), F.col("user_id")], k)
    return ranked.select("gender", "user_id", "n", "avg_rating", F.col("rank").cast("int"))


def rater_profiles(ratings: DataFrame, raters: DataFrame, movies: DataFrame) -> DataFrame:
    """Activity, mean rating and favourite genre of every registered rater, active or not.

    A rating counts once for each genre of its movie; ties go to the smaller genre.
    """
    seen = (rated(ratings).groupBy("user_id", "movie_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    activity = seen.groupBy("user_id").agg(
        F.sum("n").alias("n"), F.count("movie_id").alias("movies"),
        (F.sum("total") / F.sum("n")).alias("avg_rating"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    genres = movies.select("movie_id", F.explode(genre_list("genres")).alias("genre"))
    favourite = (seen.join(genres, "movie_id").groupBy("user_id", "genre").agg(F.sum("n").alias("n"))
                 .groupBy("user_id").agg(F.min_by("genre", F.struct(-F.col("n"), "genre")).alias("top_genre")))
    return (activity.join(favourite, "user_id", "left").join(raters.select("user_id"), "user_id", "right")
            .select("user_id", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("movies", F.lit(0)).alias("movies"),
                    "avg_rating", "first_ts", "last_ts", "top_genre"))


def rater_retention(ratings: DataFrame) -> DataFrame:
    """Of the raters who began in a month, how many and what share were active in each month.

    Months are calendar months in UTC, whatever the session's time zone.
    """
    day = F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int"))
    active = (ratings.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
              .select("user_id", F.trunc(day, "month").alias("month")).distinct())
    began = active.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    counts = began.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("active"))).over(Window.partitionBy("cohort"))
    return (counts.withColumn("cohort_size", size)
            .select("cohort", "month", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("share")))


def rating_predictions(ratings: DataFrame, cutoff: int = 1_025_481_600, movie_weight: float = 5.0,
                       rater_weight: float = 5.0) -> DataFrame:
    """Each distinct rating from ``cutoff`` on with a ``prediction`` learnt from the earlier ones.

    A prediction is the mean of the earlier ratings, plus how far the movie lies from it, plus how far
    the rater's ratings lie from those of their movies. The weights count as so many average ratings,
    so little-known movies and raters stay near the mean; unknown ones add nothing.
    """
    known = rated(ratings).select("user_id", "movie_id", "ts", "rating").distinct()
    earlier, later = known.where(F.col("ts") < cutoff), known.where(F.col("ts") >= cutoff)
    mean, least, most = earlier.agg(F.avg("rating"), F.min("rating"), F.max("rating")).first()

    def offset(rest, weight: float):
        return F.sum(rest) / (F.count(F.lit(1)) + weight)

    by_movie = earlier.groupBy("movie_id").agg(offset(F.col("rating") - F.lit(mean), movie_weight).alias("_movie"))
    by_rater = (earlier.join(by_movie, "movie_id").groupBy("user_id")
                .agg(offset(F.col("rating") - F.lit(mean) - F.col("_movie"), rater_weight).alias("_rater")))
    expected = F.lit(mean) + F.coalesce("_movie", F.lit(0.0)) + F.coalesce("_rater", F.lit(0.0))
    within = F.greatest(F.lit(least), F.least(F.lit(most), expected))
    return (later.join(by_movie, "movie_id", "left").join(by_rater, "user_id", "left")
            .select("user_id", "movie_id", "ts", "rating", within.cast("double").alias("prediction")))


# ------------------------------------------------------ jobs over a folder


def _load(spark: SparkSession, data_dir: str):
    return (table(spark, data_dir, "ratings"), table(spark, data_dir, "raters"),
            table(spark, data_dir, "movies"))


def run_most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    r, _, m = _load(spark, data_dir)
    return most_rated(r, m)


def run_best_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_by_gender(*_load(spark, data_dir))


def run_best_with_support(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_with_support(*_load(spark, data_dir))


def run_most_rated_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_rated_by_gender(*_load(spark, data_dir))


def run_cohort_most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_most_rated(*_load(spark, data_dir))


def run_cohort_best(spark: SparkSession, data_dir: str) -> DataFrame:
    r, u, _ = _load(spark, data_dir)
    return cohort_best(r, u)


def run_rating_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    r, u, _ = _load(spark, data_dir)
    return rating_by_age(r, u)


def run_top_rater_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_rater_favourites(*_load(spark, data_dir))


def run_top_rater_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    r, u, _ = _load(spark, data_dir)
    return top_rater_consensus(r, u)


def run_best_year(spark: SparkSession, data_dir: str) -> DataFrame:
    r, _, m = _load(spark, data_dir)
    return best_year(r, m)


def run_best_in_year_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    r, _, m = _load(spark, data_dir)
    return best_in_year_genre(r, m)


def run_best_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    r, _, m = _load(spark, data_dir)
    return best_per_genre(r, m)


def run_best_genre_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    r, _, m = _load(spark, data_dir)
    return best_genre_per_year(r, m)


def run_ratings_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    r, _, m = _load(spark, data_dir)
    return ratings_cogroup(r, m)


def run_rating_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    r, _, m = _load(spark, data_dir)
    return rating_coverage(r, m)


def run_ratings_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_orphans(*_load(spark, data_dir))


def run_genre_year_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_year_grid(table(spark, data_dir, "movies"))


def run_geometric_mean_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    register_geometric_mean(spark)
    return geometric_mean_by_movie(table(spark, data_dir, "ratings"))


def run_global_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return global_summary(table(spark, data_dir, "ratings"))


def run_ratings_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                       seed: int = 42) -> DataFrame:
    from tessera.operators.sampling import sample_fraction
    return sample_fraction(table(spark, data_dir, "ratings"), fraction, seed)


def run_ratings_sample_exact(spark: SparkSession, data_dir: str, n: int = 100,
                             seed: int = 42) -> DataFrame:
    from tessera.operators.sampling import sample_exact
    return sample_exact(table(spark, data_dir, "ratings"), n, seed)


def run_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    r, u, _ = _load(spark, data_dir)
    return top_users(r, u)


def run_rater_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rater_profiles(*_load(spark, data_dir))


def run_rater_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return rater_retention(table(spark, data_dir, "ratings"))



def also_liked(ratings: DataFrame, movies: DataFrame, good: float = 4, min_common: int = 5, k: int = 10) -> DataFrame:
    """For each movie the ``k`` movies whose fans are most the same people.

    A fan gave the movie ``good`` or more at least once. Similarity is the share of the fans of either movie who are fans of
    both, of whom there must be ``min_common``; ties go to the smaller movie.

    The ``min_common - 1`` most active fans of a movie are its regulars. Two movies with enough common fans have one who
    isn't a regular of both, so only such fans make pairs, and common regulars are added to their number. Users with very
    many ratings are regulars nearly everywhere, and the square of their ratings is never built.
    """
    fans = ratings.where((F.col("rating") >= good) & ~F.isnan("rating")).select("user_id", "movie_id").distinct()
    activity = fans.groupBy("user_id").agg(F.count(F.lit(1)).alias("liked"))
    regulars = (top_n_per_group(fans.join(activity, "user_id"), ["movie_id"], [F.col("liked").desc(), F.col("user_id")], min_common - 1)
                .groupBy("movie_id").agg(F.collect_list("user_id").alias("regulars")))
    liked = fans.join(regulars, "movie_id", "left").select(
        "user_id", F.struct("movie_id", F.coalesce("regulars", F.array()).alias("regulars")).alias("movie"))
    found = join_pairs(liked.withColumn("regular", F.array_contains("movie.regulars", F.col("user_id"))),
                       group="user_id", item="movie", left="a", right="b", passive="regular")
    # Few pairs repeat within a task, so they are counted only after the shuffle.
    pairs = (found.select(F.col("a.movie_id").alias("a"), F.col("b.movie_id").alias("b"),
                          F.size(F.array_intersect("a.regulars", "b.regulars")).alias("regulars"))
             .repartition("a", "b").groupBy("a", "b").agg((F.count(F.lit(1)) + F.max("regulars")).alias("common"))
             .where(F.col("common") >= min_common))
    sizes = fans.groupBy("movie_id").agg(F.count(F.lit(1)).alias("fans"))
    both = pairs.select(F.col("a").alias("movie_id"), F.col("b").alias("similar_id"), "common").unionByName(
        pairs.select(F.col("b").alias("movie_id"), F.col("a").alias("similar_id"), "common"))
    similar = (both.join(sizes, "movie_id").join(sizes.select(F.col("movie_id").alias("similar_id"), F.col("fans").alias("others")), "similar_id")
               .withColumn("similarity", F.col("common") / (F.col("fans") + F.col("others") - F.col("common"))))
    best = top_n_per_group(similar, ["movie_id"], [F.col("similarity").desc(), F.col("similar_id")], k)
    titles = movies.select(F.col("movie_id").alias("similar_id"), "title")
    return best.join(titles, "similar_id", "left").select("movie_id", "similar_id", "title", "common", "similarity", F.col("rank").cast("int"))


# ------------------------------------------------------------- table load

RATERS_SCHEMA = "user_id bigint, gender string, age int, occupation string, zipcode string"
MOVIES_SCHEMA = "movie_id bigint, title string, genres string"
RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"
VALID_STARS = [1.0, 2.0, 3.0, 4.0, 5.0]


def read_declared(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table read with a declared schema instead of the files' own."""
    return spark.read.schema(schema).parquet(path)


def checked_ratings(ratings: DataFrame, raters: DataFrame, movies: DataFrame, *more: str) -> DataFrame:
    """Ratings with ``reason``: NULL when valid, else the first failing check; the columns ``more`` stay.

    Checks in order: 'rating' (not one of 1..5 whole stars), 'user' (unknown
    user_id), 'movie' (unknown movie_id).
    """
    users = raters.select("user_id", F.lit(True).alias("_user_ok")).dropDuplicates(["user_id"])
    films = movies.select("movie_id", F.lit(True).alias("_movie_ok")).dropDuplicates(["movie_id"])
    flagged = (ratings.join(users, "user_id", "left")
               .join(films, "movie_id", "left"))
    reason = (F.when(~F.coalesce(F.col("rating").isin(VALID_STARS), F.lit(False)), "rating")
              .when(F.col("_user_ok").isNull(), "user")
              .when(F.col("_movie_ok").isNull(), "movie"))
    return flagged.select("user_id", "movie_id", "rating", "ts", reason.alias("reason"), *more)


def load_movie_tables(spark: SparkSession, src_dir: str, out_dir: str) -> DataFrame:
    """Read the three tables with declared schemas, write clean tables and a quarantine.

    Below ``out_dir`` are then ``raters``, ``movies`` and clean ``ratings`` as
    Parquet, rejected ratings rows with their reason in ``ratings_quarantine``,
    and in ``report`` one row with the counts of read, clean, repeated and
    rejected rows. Returns the clean ratings as written.
    """
    src = src_dir.rstrip("/")
    raters = read_declared(spark, f"{src}/raters.parquet", RATERS_SCHEMA)
    movies = read_declared(spark, f"{src}/movies.parquet", MOVIES_SCHEMA)
    ratings = read_declared(spark, f"{src}/ratings.parquet", RATINGS_SCHEMA)
    columns = ["user_id", "movie_id", "rating", "ts"]
    checked = checked_ratings(ratings.groupBy(columns).agg(F.count(F.lit(1)).alias("copies")), raters, movies, "copies")
    valid, copies = F.col("reason").isNull(), F.col("copies")
    total = lambda n: F.coalesce(F.sum(n), F.lit(0))
    # The joins run once: clean rows, quarantine and report all come from what this pass writes and counts.
    staged = work_dir(spark, "checked-ratings")
    report = write_observed(checked, staged, read=total(copies), clean=F.count_if(valid), repeated=total(F.when(valid, copies - 1)),
                            rejected=total(F.when(~valid, copies)))
    staged_rows = spark.read.schema(checked.schema).parquet(staged)
    rejected = staged_rows.where(~valid).withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    for name, df in {"raters": raters, "movies": movies, "ratings": staged_rows.where(valid).select(columns),
                     "ratings_quarantine": rejected.drop("copies")}.items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    spark.createDataFrame([report]).coalesce(1).write.mode("errorifexists").json(f"{out_dir}/report")
    return spark.read.schema(RATINGS_SCHEMA).parquet(f"{out_dir}/ratings")


def run_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_movie_tables(spark, data_dir, work_dir(spark, "movie-tables"))


def run_also_liked(spark: SparkSession, data_dir: str) -> DataFrame:
    return also_liked(table(spark, data_dir, "ratings"), table(spark, data_dir, "movies"))


def run_rater_panel(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 1) -> DataFrame:
    """A survey panel: ``n`` different raters of each age band, drawn at random."""
    return sample_distinct(table(spark, data_dir, "raters"), n, seed, ["user_id"], ["age"])


def run_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_predictions(table(spark, data_dir, "ratings"))
