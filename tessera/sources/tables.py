"""Loading the named Parquet tables a job reads.

Every table lives in one folder as ``<name>.parquet``. Reads are lazy, so
Catalyst prunes columns and pushes filters into the Parquet scan of each job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as Parquet in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Several tables of one folder, in the order asked for."""
    return [table(spark, data_dir, n) for n in names]


def files_within(folder: str, file_glob: str) -> str:
    """A path for streams of the files in ``folder`` that fit ``file_glob``, and of all files in folders that fit it.

    The braces make a plain name a pattern too: a stream takes a single file only by a pattern.
    """
    return f"{folder.rstrip('/')}/{{{file_glob}}}"
