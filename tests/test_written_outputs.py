"""What the load and shard jobs leave in their folders."""

import glob
import json

import pytest
from pyspark.errors import PySparkException

from tessera.plans import cells, logs, movies
from tessera.plans import text


def report(folder):
    return json.loads(open(glob.glob(f"{folder}/report/part-*")[0]).read())


def traffic(*lines):
    return [("\t".join(line),) for line in lines]


GOOD = ("1", "100", "d", "10.0.0.1", "h", "c", "1", "1", "5", "7", "200")
BAD = ("1", "101", "d", "10.0.0.1", "h", "c", "1", "1", "-", "7", "200")


def test_traffic_totals_and_quarantine(spark, scratch_dir):
    lines = spark.createDataFrame(traffic(GOOD, GOOD, BAD, ("x",)), "line string")
    logs.write_traffic_totals(lines, f"{scratch_dir}/t", f"{scratch_dir}/q")
    assert [r.value for r in spark.read.text(f"{scratch_dir}/t").collect()] == ["100\t10\t14\t24"]
    assert sorted(r.value for r in spark.read.text(f"{scratch_dir}/q").collect()) == sorted(["\t".join(BAD), "x"])
    assert [tuple(r) for r in logs.read_traffic_totals(spark, f"{scratch_dir}/t").collect()] == [("100", 10, 14, 24)]


def test_strict_traffic_totals_fail_on_a_rejected_line(spark):
    good = spark.createDataFrame(traffic(GOOD, GOOD), "line string")
    assert [tuple(r) for r in logs.traffic_totals(good, strict=True).collect()] == [("100", 10, 14, 24)]
    with pytest.raises(PySparkException, match="bad traffic line"):
        logs.traffic_totals(spark.createDataFrame(traffic(GOOD, BAD), "line string"), strict=True).collect()


def test_movie_tables_are_written_with_a_report(spark, scratch_dir):
    src = f"{scratch_dir}/src"
    tables = {"raters": ([(1, "F", 25, "x", "00000")], movies.RATERS_SCHEMA), "movies": ([(5, "A (1999)", "Drama")], movies.MOVIES_SCHEMA),
              "ratings": ([(1, 5, 4.0, 9), (1, 5, 4.0, 9), (1, 5, 4.5, 9), (2, 5, 4.0, 9), (1, 6, 4.0, 9)], movies.RATINGS_SCHEMA)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{src}/{name}.parquet")
    out = f"{scratch_dir}/out"
    assert [tuple(r) for r in movies.load_movie_tables(spark, src, out).collect()] == [(1, 5, 4.0, 9)]
    assert report(out) == {"read": 5, "clean": 1, "repeated": 1, "rejected": 3}
    assert sorted(r.reason for r in spark.read.parquet(f"{out}/ratings_quarantine").collect()) == ["movie", "rating", "user"]
    assert spark.read.parquet(f"{out}/raters").count() == spark.read.parquet(f"{out}/movies").count() == 1


def test_cells_are_written_in_key_order(spark, scratch_dir):
    log = [(f"r{i % 7}", "info", "name", i, "Put", str(i)) for i in range(30)]
    store = cells.upsert(spark.createDataFrame(log, "row_key string, family string, qualifier string, version long, kind string, value string"))
    cells.write_sorted(store.coalesce(1), f"{scratch_dir}/c")
    keys = [r.row_key for f in sorted(glob.glob(f"{scratch_dir}/c/part-*")) for r in spark.read.parquet(f).collect()]
    assert keys == sorted(keys) and len(keys) == 21
