"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and return it as read back.

    Later steps read the files instead of repeating the work, whichever executors are left.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
