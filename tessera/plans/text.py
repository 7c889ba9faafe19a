"""Word and character counts over a text collection, and sharded outputs of them.

Texts are split into lines at '\\n' (a '\\r' before it dropped); words are the
tokens between single spaces or tabs under Java split rules (inner empty
tokens kept, trailing ones dropped, an empty line one empty token). Counting
is a plain ``groupBy().count()``: Spark counts partially inside each task, so
the shuffle carries one row per distinct word per task, not one per word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import code_points, split_lines, split_tokens
from tessera.session import work_dir
from tessera.sources.io import routed_shard, sink_hash_shards, sink_routed_shards
from tessera.sources.tables import table


def lines_of(docs: DataFrame, col: str = "text") -> DataFrame:
    """One row per line of each non-NULL text."""
    return docs.where(F.col(col).isNotNull()).select(F.explode(split_lines(col)).alias("line"))


def word_count(docs: DataFrame, col: str = "text") -> DataFrame:
    """``word, n`` over all lines."""
    words = lines_of(docs, col).select(F.explode(split_tokens("line", " \t")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def char_count(docs: DataFrame, col: str = "text") -> DataFrame:
    """``ch, n``: every code point of every line, spaces included, line breaks not."""
    chars = lines_of(docs, col).select(F.explode(code_points(F.col("line"))).alias("ch"))
    return chars.groupBy("ch").agg(F.count(F.lit(1)).alias("n"))


def word_count_routed(docs: DataFrame, col: str = "text") -> DataFrame:
    """Word counts with the shard each word is routed to by its first letter."""
    return word_count(docs, col).withColumn("shard", routed_shard("word"))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents").select("text")


def run_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count(_texts(spark, data_dir))


def run_char_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return char_count(_texts(spark, data_dir))


def run_char_count_sharded(spark: SparkSession, data_dir: str, n_shards: int = 3) -> DataFrame:
    """Write the character counts as ``n_shards`` folders sorted by character and return them."""
    path = work_dir(spark, "char-count-shards")
    sink_hash_shards(char_count(_texts(spark, data_dir)), "ch", n_shards, path)
    return spark.read.schema("ch string, n bigint, shard int").parquet(path)


def run_word_count_routed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word counts as two folders, words from a to j in one, and return them."""
    path = work_dir(spark, "word-count-shards")
    sink_routed_shards(word_count(_texts(spark, data_dir)), "word", path)
    return spark.read.schema("word string, n bigint, shard int").parquet(path)
