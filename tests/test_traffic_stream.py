"""The traffic lines here are made up for the test, damaged ones included."""

import os

from tessera.streaming import lines as stream


def test_traffic_is_taken_in_once_across_restarts(spark, scratch_dir):
    source, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    good = "5\tp\t\t1.2.3.4\th\t\t1\t2\t3\t4\t"
    arrivals = [[good, good, "", "x" + good], [good + "\tmore", good, good.replace("3\t4", "99999999999999999999\t4")]]
    for rows in arrivals:
        spark.createDataFrame([(r,) for r in rows], "line string").coalesce(1).write.mode("append").parquet(source)
        for _ in range(2):
            stream.ingest_traffic(stream.file_lines(spark, source), out, os.path.join(scratch_dir, "checkpoint"))
    records = spark.read.schema(stream.TRAFFIC_SCHEMA).parquet(f"{out}/records").select(stream.FIELDS).collect()
    assert [tuple(r) for r in records] == [(5, "p", "", "1.2.3.4", "h", "", 1, 2, 3, 4, "")] * 3
    rejected = [r.line for r in spark.read.parquet(f"{out}/quarantine").select("line").collect()]
    assert sorted(rejected) == sorted(r for rows in arrivals for r in rows if r != good)
