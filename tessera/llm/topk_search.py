"""Exact top-k search: tiled matrix products, selection per tile, tree merge of the per-query lists."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

QUERY_BLOCK = 4096
SHARD_ROWS = 16384
MERGE_FAN_IN = 32


def _matrix(table: pa.Table, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and the scaled, floored vectors in the same order."""
    ids = table.column("id").to_numpy()
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    vectors = flat.reshape(len(ids), -1)[order].astype(np.float64)
    return ids[order], np.floor(scale * vectors)


def _select(queries: pa.Table, shard: pa.Table, k: int, scale: float, rows: int = 1024) -> pa.Table:
    """The k best candidates of one shard for each query of one block."""
    found: list[tuple] = []
    if queries.num_rows and shard.num_rows:
        (q_ids, q), (c_ids, c) = _matrix(queries, scale), _matrix(shard, scale)
        distinct, first = np.unique(c_ids, return_index=True)
        n = len(distinct)
        largest = float(np.abs(q).max(initial=1)) * float(np.abs(c).max(initial=1)) * max(1, q.shape[1]) * n
        if largest >= 2 ** 52:  # beyond what doubles hold exactly: Python's whole numbers
            q, c = (np.array([[int(x) for x in v] for v in m], dtype=object).reshape(m.shape) for m in (q, c))
        for at in range(0, len(q), rows):
            scores = q[at:at + rows] @ c.T
            if n < len(c_ids):
                scores = np.maximum.reduceat(scores, first, axis=1)
            # One number orders by score, then by smaller id.
            keys = scores * n + np.arange(n - 1, -1, -1)
            take = min(k + 1, n)  # one more, as the query's own row goes
            best = (np.argpartition(-keys, take - 1, axis=1) if keys.dtype != object
                    else np.argsort(-keys, axis=1))[:, :take]
            for i, row in enumerate(best):
                row = row[distinct[row] != q_ids[at + i]]
                row = row[np.argsort(-keys[i, row])][:k]
                found += [(int(q_ids[at + i]), int(distinct[j]),
                           max(-2 ** 63, min(2 ** 63 - 1, int(scores[i, j])))) for j in row]
    columns = list(zip(*found)) or [(), (), ()]
    shard_id = (queries if queries.num_rows else shard).column("shard")[0].as_py()
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                     "score": pa.array(columns[2], pa.int64()),
                     "shard": pa.array([shard_id] * len(found), pa.int64())})


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10, scale: float = 1024.0,
          id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query, with rank from 1.

    Vectors are scored as whole numbers, ``floor(scale * x)``. Queries are cut into blocks and
    candidates into shards of bounded size; each pair of a block and a shard is one matrix product,
    and the lists of up to 32 shards merge at a time.

    Rows with a null id, a null vector or a null or non-finite component take no part, and vectors
    meet only those of their own length. A candidate with the query's id is left out. A candidate id
    on several rows counts once, with its best score; a query id on several rows is asked once, with
    its smallest vector. Equal scores go to the smaller id. Scores beyond a long are cut to its range.
    """
    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
                .filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & finite))

    asked = usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    against = usable(candidates)
    blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    shards = max(1, math.ceil(candidates.count() / SHARD_ROWS))
    slot = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    tile = ["length", "block", "shard"]
    left = asked.select("id", "vector", F.size("vector").alias("length"), slot(blocks).alias("block"),
                        every(shards).alias("shard"))
    right = against.select("id", "vector", F.size("vector").alias("length"), slot(shards).alias("shard"),
                           every(blocks).alias("block"))
    lists = (left.groupBy(*tile).cogroup(right.groupBy(*tile))
             .applyInArrow(lambda a, b: _select(a, b, k, scale),
                           "query_id long, vec_id long, score long, shard long"))
    best = lambda *keys: F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.col("score").desc(), "vec_id"))
    while shards > MERGE_FAN_IN:
        shards = math.ceil(shards / MERGE_FAN_IN)
        lists = (lists.withColumn("shard", F.floor(F.col("shard") / MERGE_FAN_IN))
                 .withColumn("rank", best("query_id", "shard")).filter(F.col("rank") <= k).drop("rank"))
    return (lists.withColumn("rank", best("query_id")).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_top_k_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding among all embeddings."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors)
