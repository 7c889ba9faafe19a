import random

from pyspark.sql import functions as F

from tessera.plans import cells

SCHEMA = "row_key string, family string, qualifier string, version bigint, kind string, value string"


def replay(log):
    """Resolve a mutation log by replaying it one event at a time."""
    rows = set(log)
    by_cell = {}
    for rk, fam, q, ver, kind, val in rows:
        by_cell.setdefault((rk, fam, q), []).append((ver, kind, val))
    out = {}
    for cell, events in by_cell.items():
        puts = {}
        for ver, kind, val in events:
            if kind == "Put":
                puts[ver] = max(puts[ver], val) if ver in puts else val
        alive = dict(puts)
        for ver in sorted({v for v, k, _ in events if k == "Delete"}):
            older = [p for p in alive if p < ver]
            if older:
                del alive[max(older)]
        out[cell] = alive
    return out


def random_log(seed, cells_n=30, events=400):
    rnd = random.Random(seed)
    log = []
    for _ in range(events):
        rk = f"rk{rnd.randrange(cells_n // 3)}"
        q = rnd.choice(["name", "age"])
        ver = rnd.randrange(12)
        if rnd.random() < 0.35:
            log.append((rk, "info", q, ver, "Delete", None))
        else:
            log.append((rk, "info", q, ver, "Put", rnd.choice(["a", "b", "c", " 7", "n/a"])))
    log += log[:20]  # repeated rows count once
    return log


def test_current_and_upsert_match_replay(spark):
    for seed in range(3):
        log = random_log(seed)
        df = spark.createDataFrame(log, SCHEMA)
        expected = replay(log)
        want_current = {(c[0], c[1], c[2], max(v), v[max(v)]) for c, v in expected.items() if v}
        got_current = {tuple(r) for r in cells.current_cells(df).collect()}
        assert got_current == want_current
        want_store = {(c[0], c[1], c[2], ver, v[ver]) for c, v in expected.items()
                      for ver in sorted(v, reverse=True)[:3]}
        got_store = {tuple(r) for r in cells.upsert(df, 3).collect()}
        assert got_store == want_store


def test_a_cell_resolves_alike_in_periods_of_any_length(spark):
    log = random_log(7, cells_n=3, events=300)
    expected = {(*c, ver, val) for c, v in replay(log).items() for ver, val in v.items()}
    df = spark.createDataFrame([(rk, f, q, v - 6, k, val) for rk, f, q, v, k, val in log], SCHEMA)
    for period in (1, 2, 5, 100):
        got = {(*r[:3], r.version + 6, r.value) for r in cells.remaining_puts(df, period).collect()}
        assert got == expected


def test_put_and_delete_of_equal_version_keeps_the_put(spark):
    log = [("r", "info", "age", 5, "Put", "x"), ("r", "info", "age", 5, "Delete", None),
           ("r", "info", "age", 3, "Put", "old")]
    got = cells.upsert(spark.createDataFrame(log, SCHEMA)).collect()
    assert {(r.version, r.value) for r in got} == {(5, "x")}


def test_value_filter_keeps_rows_missing_the_column(spark):
    log = [("r1", "info", "age", 1, "Put", "30"), ("r2", "info", "age", 1, "Put", "9"),
           ("r3", "info", "name", 1, "Put", "Ann"), ("r4", "info", "age", 1, "Put", "n/a")]
    cur = cells.current_cells(spark.createDataFrame(log, SCHEMA))
    keep = {r.row_key for r in cells.value_filter(cur, "info:age", ">", 18, True).collect()}
    assert keep == {"r1", "r3"}
    strict = {r.row_key for r in cells.value_filter(cur, "info:age", ">", 18, False).collect()}
    assert strict == {"r1"}


def test_page_counts_rows_in_binary_key_order(spark):
    log = [(k, "info", "name", 1, "Put", k) for k in ["1", "10", "2"]]
    cur = cells.current_cells(spark.createDataFrame(log, SCHEMA))
    assert [r.row_key for r in cells.page(cur, page_no=2, size=1).collect()] == ["10"]
    assert [r.row_key for r in cells.page(cur, after="10", size=5).collect()] == ["2"]
    assert {r.row_key for r in cells.page(cur, page_no=0, size=1).collect()} == {"1"}


def test_to_rows_types_and_missing(spark):
    log = [("r1", "info", "age", 1, "Put", " 42"), ("r1", "score", "math", 1, "Put", ""),
           ("r2", "extra", "tag_x", 1, "Put", "y")]
    rows = {r.row_key: r for r in cells.to_rows(cells.current_cells(
        spark.createDataFrame(log, SCHEMA))).collect()}
    assert rows["r1"].age == 42 and rows["r1"].math is None
    assert rows["r2"].name is None


def test_bulk_load_one_cell_per_non_null_field(spark):
    people = spark.createDataFrame([(1, "F", 30, None), (1, "F", 30, None), (2, None, None, "x")],
                                   "user_id bigint, gender string, age int, zipcode string")
    got = {tuple(r) for r in cells.bulk_load(people, "user_id", ["gender", "age", "zipcode"]).collect()}
    assert got == {("1", "info", "gender", 0, "F"), ("1", "info", "age", 0, "30"),
                   ("2", "info", "zipcode", 0, "x")}


def test_reads_of_current_cells(spark):
    log = [("r1", "info", "name", 1, "Put", "Ann"), ("r1", "info", "age", 1, "Put", "30"), ("r1", "score", "math", 1, "Put", "9"),
           ("r2", "info", "name", 1, "Put", "Bo"), ("r2", "info", "age", 1, "Put", "12"), ("r27", "extra", "tag_x", 1, "Put", "y"),
           ("r3", "info", "name", 1, "Put", "Cy"), ("r3", "info", "name", 2, "Delete", None)]
    cur = cells.current_cells(spark.createDataFrame(log, SCHEMA))
    found = lambda df: sorted((r.row_key, r.qualifier) for r in df.collect())
    assert found(cells.get_rows(cur, ["r2", "r3", "none"])) == [("r2", "age"), ("r2", "name")]
    assert found(cells.scan(cur, "r1", "r2", ["info:name", "score:math"])) == [("r1", "math"), ("r1", "name")]
    assert found(cells.scan(cur, "r2", None)) == [("r2", "age"), ("r2", "name"), ("r27", "tag_x")]
    assert found(cells.keep_families(cur, ["score", "extra"])) == [("r1", "math"), ("r27", "tag_x")]
    assert found(cells.prefix_filter(cur, "ma", "tag")) == [("r1", "math"), ("r27", "tag_x")]
    assert found(cells.key_regex(cur, "7$")) == [("r27", "tag_x")]
    both = [("info:age", ">", 18), ("info:name", "=", "Bo")]
    assert {k for k, _ in found(cells.filter_rows(cur, both, "any", keep_missing=False))} == {"r1", "r2"}
    assert {k for k, _ in found(cells.filter_rows(cur, both, "all"))} == {"r27"}
    counts = {r.ch: r.n for r in cells.coordinate_char_count(cur.where("row_key = 'r27'")).collect()}
    assert counts == {"r": 2, "2": 1, "7": 1, "/": 1, "e": 1, "x": 2, "t": 2, "a": 2, ":": 1, "g": 1, "_": 1}


def test_the_log_is_read_and_shuffled_once(spark, sf001):
    df = cells.run_value_filter(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Scan parquet") == 1 and final.count("REPARTITION_BY_COL") == 1 + final.count("ReusedExchange")


def test_changes_since_match_replays(spark):
    log = random_log(5, cells_n=300)
    old, new = replay([e for e in log if e[3] < 6]), replay(log)
    value = lambda state, cell: state[cell][max(state[cell])] if state.get(cell) else None
    want = set()
    for cell in set(old) | set(new):
        a, b = value(old, cell), value(new, cell)
        if a != b:
            want.add((*cell, "added" if a is None else "removed" if b is None else "changed", a, b))
    got = cells.changes_since(spark.createDataFrame(log, SCHEMA), 6)
    assert {tuple(r) for r in got.collect()} == want and len({c[3] for c in want}) == 3


def test_merged_store_equals_a_full_rebuild(spark, scratch_dir):
    log = random_log(9, cells_n=60, events=500)
    df = spark.createDataFrame(log, SCHEMA)
    want = {tuple(r) for r in cells.upsert(df).collect()}
    for batch in (log[300:], log[:200], log[150:300], log[:50]):  # late, overlapping and repeated rows
        got = cells.merge_log(spark.createDataFrame(batch, SCHEMA), scratch_dir)
    assert {tuple(r) for r in got.collect()} == want
    folders = lambda df: {r[0].rpartition("/")[0] for r in df.select(F.input_file_name()).distinct().collect()}
    before = folders(got)
    after = cells.merge_log(spark.createDataFrame([("rk1", "info", "name", 99, "Put", "z")], SCHEMA), scratch_dir)
    assert ("rk1", "info", "name", 99, "z") in {tuple(r) for r in after.collect()}
    assert len(before - folders(after)) == 1  # the files of all other parts are still in use
    gone = [(*r[:4], "Delete", None) for r in [("rk1", "info", q, 1000 + i) for q in ("name", "age") for i in range(200)]]
    assert "rk1" not in {r.row_key for r in cells.merge_log(spark.createDataFrame(gone, SCHEMA), scratch_dir).collect()}
