"""Stored tables in parts, of which a merge rewrites only those that it touches.

``data`` holds the rows of each write in a folder of its own, and ``parts`` lists which parts a write
replaced. It is written last, so a write that fails halfway leaves the table as it was. Files are never
changed; those of replaced parts stay until their owner removes them. One job at a time may write.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PARTS = 64


def part_of(key: str, parts: int = PARTS) -> Column:
    """The part that rows of a key belong to."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def _writes(spark: SparkSession, path: str) -> dict[int, tuple[int, str]]:
    """The number and folder of the newest write of each part."""
    try:
        log = spark.read.schema("number long, part int, run string").parquet(f"{path}/parts")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    newest = log.groupBy("part").agg(F.max(F.struct("number", "run")).alias("w")).collect()  # one row per part
    return {r.part: (r.w.number, r.w.run) for r in newest}


def read_parts(spark: SparkSession, path: str, schema: str, parts: Iterable[int] | None = None) -> DataFrame:
    """The table's rows, or those of some parts; only their newest files are read."""
    wanted = None if parts is None else set(parts)
    files = [f"{run}/{part}" for part, (_, run) in _writes(spark, path).items() if wanted is None or part in wanted]
    if not files:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, run string, part int").parquet(f"{path}/data")
    return rows.where(F.concat_ws("/", "run", "part").isin(files)).drop("run", "part")


def write_parts(rows: DataFrame, path: str, parts: Iterable[int], key: str, sort: Iterable[str], count: int = PARTS) -> None:
    """Replace ``parts`` by ``rows``, each part sorted by ``sort``; a part without rows becomes empty."""
    spark, run = rows.sparkSession, uuid.uuid4().hex
    number = max((n for n, _ in _writes(spark, path).values()), default=0) + 1
    (rows.withColumn("part", part_of(key, count)).repartitionByRange("part", *sort).sortWithinPartitions("part", *sort)
     .write.partitionBy("part").parquet(f"{path}/data/run={run}"))
    done = spark.createDataFrame([(number, part, run) for part in sorted(parts)], "number long, part int, run string")
    done.coalesce(1).write.mode("append").parquet(f"{path}/parts")


def touched(rows: DataFrame, key: str, count: int = PARTS) -> list[int]:
    """The parts that hold the keys of ``rows``: ``count`` of them at most."""
    return [r.part for r in rows.select(part_of(key, count).alias("part")).distinct().collect()]
