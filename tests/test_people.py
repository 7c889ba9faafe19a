"""The lines here are made up for the tests, damaged ones included."""

import random

from tessera.plans import people


def test_feeds_merge(spark, scratch_dir):
    lines = [
        (1, "csv", '1,"Ann ""A"", B",30,Oslo,100'), (2, "text", '1|Ann "x"|n/a||200'),
        (3, "json", '{"updated_ms": 150, "person_id": "2", "name": "Bo", "age": "34", "other": [1]}'),
        (4, "csv", "2,Late,7,Rome,150"), (5, "csv", "3,Cut"), (6, "text", "4|D|1|X|99999999999999999999"),
        (7, "json", '{"person_id": 5, "updated_ms": 1} x'), (8, "json", '[{"person_id": 5, "updated_ms": 1}]'),
        (9, "json", '{"person_id": 5, "upd'), (10, "xml", "6|E|1|X|1"), (11, "csv", ""), (12, "text", " 7|F|1|X|1"),
        (13, "csv", '8,,99999999999,"",5'), (14, "json", ""), (15, "json", '{"person_id": 9.0, "updated_ms": 1}'),
        (16, "json", '{"person_id": 6, "updated_ms": 1}],"record":[{"person_id": 6, "updated_ms": 1}'),
        (17, "json", '{"person_id": 6, "updated_ms": 1},"record":{"person_id": 6, "updated_ms": 1}')]
    df = spark.createDataFrame(lines, "line_id bigint, feed string, line string")
    got = {tuple(r) for r in people.merge_feeds(df, f"{scratch_dir}/out").collect()}
    assert got == {(1, 'Ann "x"', None, None, 200, "text"), (2, "Late", 7, "Rome", 150, "csv"), (8, None, None, None, 5, "csv")}
    rejected = {tuple(r) for r in spark.read.parquet(f"{scratch_dir}/out/quarantine").select("line_id", "feed", "line").collect()}
    assert rejected == {r for r in lines if r[0] in (5, 6, 7, 8, 9, 10, 11, 12, 14, 15, 16, 17)}


def test_json_fields(spark):
    line = '{"updated_ms": 150, "person_id": "2", "name": "B\\u00f8", "age": "34", "other": [1]}'
    row = people.parse_people(spark.createDataFrame([(1, "json", line)], "line_id bigint, feed string, line string")).first()
    assert (row.person_id, row.name, row.age, row.city, row.updated_ms, row.rejected) == (2, "Bø", 34, None, 150, False)


def test_history_is_the_same_however_its_lines_are_divided(spark, scratch_dir):
    rnd = random.Random(8)
    rows = [(i, "text", f"{rnd.randrange(25)}|N{i}|{i}||{rnd.randrange(12)}") for i in range(150)] + [(150, "text", "cut"), (151, "csv", "1,A,1,B,99")]
    last = {}
    for i, feed, line in rows:
        if line != "cut":
            person, name, age, city, ms = line.replace(",", "|").split("|")
            last[int(person), int(ms)] = (name, int(age), city or None, feed, i)
    want = {(p, ms, min((m for q, m in last if q == p and m > ms), default=None), *r) for (p, ms), r in last.items()}
    schema = "line_id bigint, feed string, line string"
    for name, batches in {"once": [rows], "parts": [rows[100:], rows[:60], rows[40:120], rows[:60]]}.items():
        for batch in batches:
            got = people.merge_history(spark.createDataFrame(batch, schema), f"{scratch_dir}/{name}")
        assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)
    assert [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/once/quarantine").collect()] == [(150, "text", "cut")]
    report = spark.read.json(f"{scratch_dir}/parts/report").select("read", "accepted", "rejected").collect()
    assert sorted(map(tuple, report)) == [(52, 51, 1), (60, 60, 0), (60, 60, 0), (80, 80, 0)]
    assert people.merge_history(spark.createDataFrame([], schema), f"{scratch_dir}/none").count() == 0
