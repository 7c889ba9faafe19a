"""Ordering, top-k and numbering.

Top-k per group uses ``row_number`` with a filter, which Spark plans as a
partial per-partition limit before the shuffle (WindowGroupLimit), so even a
group holding a large share of the rows ships only k rows per partition.

Full numbering (every row gets its place) cannot use an unpartitioned window,
which would pull the whole table into one task. ``global_row_number`` sorts
with a range exchange, numbers rows inside each sorted partition and adds the
row counts of the partitions before it; ``group_row_number`` derives ranks
within groups from those global positions, so one large group is spread over
many partitions instead of one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

ColumnLike = Column | str


def _cols(cols: Sequence[ColumnLike] | ColumnLike) -> list[ColumnLike]:
    return [cols] if isinstance(cols, (str, Column)) else list(cols)


def top_k(df: DataFrame, order: Sequence[ColumnLike], k: int | None,
          rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` (all rows when k is None), with a 1-based rank.

    Planned as a global sort with a limit (TakeOrderedAndProject): each task
    keeps only its own k best rows.
    """
    order = _cols(order)
    if k is None:
        return global_row_number(df, order, rank_col).withColumn(
            rank_col, F.col(rank_col).cast("int"))
    # Limit first so the numbering window runs over at most k rows in one task.
    limited = df.orderBy(*order).limit(k)
    ranked = limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked


def top_n_per_group(df: DataFrame, group: Sequence[ColumnLike], order: Sequence[ColumnLike],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """At most n rows per group, numbered 1..n in ``order``."""
    w = Window.partitionBy(*_cols(group)).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def global_row_number(df: DataFrame, order: Sequence[ColumnLike],
                      out_col: str = "row_number") -> DataFrame:
    """Number all rows 1..N in ``order`` without moving the table into one task.

    The sorted data is checkpointed to the session's checkpoint folder so the
    per-partition counts and the numbered rows come from the same partitioning.
    """
    order = _cols(order)
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sorted_df = (df.orderBy(*order)
                 .withColumn("_gid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    part = F.shiftright(F.col("_gid"), 33)
    local = F.col("_gid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = sorted_df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a size bound that does not grow with the data.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = offsets.fillna(0, subset=["_offset"])
    numbered = (sorted_df.withColumn("_part", part)
                .join(F.broadcast(offsets), "_part")
                .withColumn(out_col, F.col("_offset") + local + 1)
                .drop("_gid", "_part", "_offset"))
    return numbered


def group_row_number(df: DataFrame, group: Sequence[ColumnLike], order: Sequence[ColumnLike],
                     out_col: str = "rank") -> DataFrame:
    """Rank 1..n of every row within its group, safe for very large groups.

    Rows are numbered globally in (group, order); a group's rank is the global
    position minus the position of its first row. The first positions are
    computed per (partition, group), so the join that attaches them is keyed by
    partition too and never gathers one whole group into a single task.
    """
    group = _cols(group)
    order = _cols(order)
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    gnames = [g if isinstance(g, str) else None for g in group]
    if None in gnames:
        raise ValueError("group columns must be given by name")
    sorted_df = (df.orderBy(*group, *order)
                 .withColumn("_gid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    part = F.shiftright(F.col("_gid"), 33)
    local = F.col("_gid").bitwiseAND(F.lit((1 << 33) - 1))
    with_part = sorted_df.withColumn("_part", part).withColumn("_local", local)
    # One row per partition: a size bound that does not grow with the data.
    counts = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    positioned = (with_part.join(F.broadcast(offsets), "_part")
                  .withColumn("_pos", F.col("_offset") + F.col("_local")))
    # First position of each group inside each partition, then per group.
    firsts = positioned.groupBy("_part", *gnames).agg(F.min("_pos").alias("_first_here"))
    group_first = firsts.groupBy(*gnames).agg(F.min("_first_here").alias("_first"))
    starts = (firsts.alias("a")
              .join(group_first.alias("b"),
                    [F.col(f"a.{g}").eqNullSafe(F.col(f"b.{g}")) for g in gnames], "inner")
              .select(F.col("a._part").alias("_part"),
                      *[F.col(f"a.{g}").alias(f"_g_{g}") for g in gnames],
                      F.col("b._first").alias("_first")))
    cond = [F.col("_part") == F.col("_s_part")] + [
        F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in gnames]
    starts = starts.withColumnRenamed("_part", "_s_part")
    out = (positioned.join(starts, cond, "inner")
           .withColumn(out_col, (F.col("_pos") - F.col("_first") + 1).cast("int"))
           .drop("_gid", "_part", "_local", "_offset", "_pos", "_s_part", "_first",
                 *[f"_g_{g}" for g in gnames]))
    return out
