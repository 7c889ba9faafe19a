"""Seeded samples: a Bernoulli fraction, and exactly n rows drawn with or without replacement."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import join_range
from tessera.operators.ranking import top_n_per_group


def sample_fraction(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (repeatable per seed)."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_exact(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``n`` rows drawn uniformly with replacement (none if ``df`` is empty).

    Rows are numbered inside their partitions (partition id and position), and
    ``n`` uniform positions in [0, N) are drawn as a distributed range.
    Positions map to (partition, position) with a range join against the
    partition offsets, and the chosen rows are picked with a join on the row
    number, repeated as often as they were drawn. The input must come from a
    deterministic source (such as a file scan) so that both passes see the
    same partitioning.
    """
    numbered = df.withColumn("_rid", F.monotonically_increasing_id())
    counts = (numbered.groupBy(F.shiftright("_rid", 33).alias("_part"))
              .agg(F.count(F.lit(1)).alias("_cnt")))
    total, parts = counts.agg(F.coalesce(F.sum("_cnt"), F.lit(0)), F.count(F.lit(1))).first()
    if total == 0 or n <= 0:
        return df.limit(0)
    # One row per partition.
    end = F.sum("_cnt").over(Window.orderBy("_part"))
    ranges = counts.select("_part", (end - F.col("_cnt")).alias("lo"), (end - 1).alias("hi"))
    draws = df.sparkSession.range(0, n, 1, n // 100_000 + 1).select(
        F.floor(F.rand(seed) * F.lit(total)).cast("bigint").alias("_pos"))
    located = join_range(draws, "_pos", ranges, how="inner",
                         bucket_bits=int(math.log2(max(1, total // parts))))
    picks = (located.select(((F.col("_part") * F.lit(1 << 33)) + (F.col("_pos") - F.col("lo")))
                            .alias("_rid"))
             .groupBy("_rid").agg(F.count(F.lit(1)).alias("_times")))
    return (numbered.join(picks, "_rid")
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_times").cast("int"))))
            .drop("_rid", "_times", "_copy"))


def sample_distinct(df: DataFrame, n: int, seed: int, key: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``n`` different rows of each group ``by`` (or of all), each equally likely; all rows of a smaller group.

    The rows with the smallest hashes of ``seed`` and ``key`` are drawn, so the order in which rows are read does not
    matter, and each task passes on at most ``n`` rows of a group. ``key`` tells rows apart.
    """
    order = [F.xxhash64(F.lit(seed), *key), *key]
    if not by:
        return df.orderBy(*order).limit(n)
    return top_n_per_group(df, by, order, n, "_place").drop("_place")
