"""Streams of tables that are stored as folders of files. The rows are made up for the test."""

import os

import pytest

from tessera.streaming import lines


def test_traffic_ingest(spark, scratch_dir):
    line = "5\tp\t\t1.2.3.4\th\t\t1\t2\t3\t4\t"
    spark.createDataFrame([(line,), (line,)], "line string").repartition(2).write.parquet(f"{scratch_dir}/traffic_lines.parquet")
    got = [tuple(r) for r in lines.run_traffic_ingest(spark, scratch_dir).collect()]
    assert got == [(5, "p", "", "1.2.3.4", "h", "", 1, 2, 3, 4, "")] * 2
