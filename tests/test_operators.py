import math

from pyspark.sql import functions as F

from tessera.functions.addresses import ip_number, pad_ip
from tessera.functions.text import split_tokens
from tessera.operators import relational, sampling
from tessera.operators.aggregates import geometric_mean, register_geometric_mean
from tessera.operators.ranking import global_row_number, group_row_number


def test_split_tokens_java_rules(spark):
    df = spark.createDataFrame([("x  y x ",), ("",), ("  ",), ("a\tb",)], "s string")
    got = [r.t for r in df.select(split_tokens("s").alias("t")).collect()]
    assert got == [["x", "", "y", "x"], [""], [], ["a", "b"]]


def test_subtract_keeps_left_repeats(spark):
    left = spark.createDataFrame([(1,), (3,), (3,), (4,), (4,)], "v int")
    right = spark.createDataFrame([(1,), (4,)], "v int")
    assert sorted(r.v for r in relational.subtract(left, right).collect()) == [3, 3]


def test_geometric_mean_rules(spark):
    rows = [(1, 2.0), (1, 8.0), (2, 0.0), (2, 5.0), (3, -2.0), (3, -8.0), (4, -2.0), (4, 8.0),
            (5, None), (6, 1e308), (6, 1e308)]
    df = spark.createDataFrame(rows, "k int, x double")
    got = {r.k: r.g for r in df.groupBy("k").agg(geometric_mean("x").alias("g")).collect()}
    assert math.isclose(got[1], 4.0) and got[2] == 0.0 and math.isclose(got[3], 4.0)
    assert math.isnan(got[4]) and got[5] is None and math.isclose(got[6], 1e308, rel_tol=1e-9)
    register_geometric_mean(spark, "geo_mean")
    df.createOrReplaceTempView("geo_input")
    sql = {r.k: r.g for r in spark.sql("SELECT k, geo_mean(x) AS g FROM geo_input GROUP BY k").collect()}
    assert math.isclose(sql[1], 4.0) and sql[5] is None


def test_address_functions(spark):
    df = spark.createDataFrame([("10.0.1.2",), (" 010.000.001.002 ",), ("1.2.3.256",), ("-",),
                                ("10.2.30.1234",), (None,)], "ip string")
    got = df.select(ip_number("ip").alias("n"), pad_ip("ip").alias("p")).collect()
    assert [r.n for r in got] == [167772418, 167772418, None, None, None, None]
    assert got[4].p == "010.002.030.234" and got[3].p == "00-" and got[5].p is None


def test_numbering_without_single_task(spark):
    df = spark.range(0, 500).select((F.col("id") % 7).alias("g"), F.col("id").alias("v"))
    df = df.repartition(5)
    glob = {r.v: r.row_number for r in global_row_number(df, [F.col("v").desc()]).collect()}
    assert glob[499] == 1 and glob[0] == 500
    grp = group_row_number(df, ["g"], [F.col("v")], "rank").collect()
    for r in grp:
        assert r.rank == r.v // 7 + 1


def test_sample_exact_size_membership_repeatability(spark):
    df = spark.range(0, 1000).select(F.col("id"), (F.col("id") % 10).alias("m")).repartition(4)
    df = df.cache()
    a = sampling.sample_exact(df, 250, seed=7).collect()
    b = sampling.sample_exact(df, 250, seed=7).collect()
    assert len(a) == 250 and sorted(a) == sorted(b)
    assert all(0 <= r.id < 1000 for r in a)
    assert sampling.sample_exact(df.limit(0), 5, seed=1).count() == 0


def test_sample_fraction_bounds(spark):
    df = spark.range(0, 20000)
    n = sampling.sample_fraction(df, 0.1, 3).count()
    assert abs(n - 2000) <= 5 * math.sqrt(20000 * 0.1 * 0.9)
    assert n == sampling.sample_fraction(df, 0.1, 3).count()


def test_distinct_samples_are_exact_repeatable_and_even(spark):
    df = spark.range(40).selectExpr("id", "IF(id < 30, 1, NULL) AS band")
    drawn = [r.id for seed in range(60) for r in sampling.sample_distinct(df.where("band = 1"), 6, seed, ["id"]).collect()]
    assert len(drawn) == 360 and all(2 <= drawn.count(i) <= 26 for i in range(30))  # 12 each, within five standard errors
    one = sorted(r.id for r in sampling.sample_distinct(df, 12, 5, ["id"], ["band"]).collect())
    again = sorted(r.id for r in sampling.sample_distinct(df.repartition(7), 12, 5, ["id"], ["band"]).collect())
    assert one == again and len(set(one)) == 22 and one[12:] == list(range(30, 40))
