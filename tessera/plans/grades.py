"""Score-sheet analyses: one sheet per student and course with a list of scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import group_row_number
from tessera.sources.tables import table


def scores(sheets: DataFrame) -> DataFrame:
    """``course, student, score``: one row per non-NULL element of every list."""
    return (sheets.select("course", "student", F.explode("scores").alias("score"))
            .where(F.col("score").isNotNull()))


def course_stats(sheets: DataFrame) -> DataFrame:
    """Highest, lowest and mean score and score count per course (names as stored)."""
    return scores(sheets).groupBy("course").agg(
        F.max("score").alias("max_score"), F.min("score").alias("min_score"),
        F.avg("score").alias("avg_score"), F.count(F.lit(1)).alias("n"))


def course_score_groups(sheets: DataFrame, min_count: int = 1) -> DataFrame:
    """Per (course, score), the distinct students who got it, sorted and joined by ','."""
    who = scores(sheets).select("course", "score", "student").distinct()
    groups = who.groupBy("course", "score").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_join(F.sort_array(F.collect_list("student")), ",").alias("students"))
    return groups.where(F.col("n") >= min_count)


def sheet_mean(col: str = "scores"):
    """Mean of the non-NULL elements of a score list; NULL for a NULL, empty or all-NULL list."""
    present = F.filter(F.col(col), lambda x: x.isNotNull())
    total = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(present) > 0, total / F.size(present))


def course_ranked_means(sheets: DataFrame) -> DataFrame:
    """Each sheet's mean, ranked within its course from best to worst (NULL means last).

    Ranks come from :func:`group_row_number`, which spreads a course holding
    many sheets over several tasks instead of sorting it in one.
    """
    means = sheets.select("course", "student", sheet_mean().alias("avg_score"))
    ranked = group_row_number(means, ["course"],
                              [F.col("avg_score").desc_nulls_last(), F.col("student")], "rank")
    return ranked.select("course", "student", "avg_score", "rank")


def run_course_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return course_stats(table(spark, data_dir, "score_sheets"))


def run_course_score_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return course_score_groups(table(spark, data_dir, "score_sheets"))


def run_course_ranked_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return course_ranked_means(table(spark, data_dir, "score_sheets"))
