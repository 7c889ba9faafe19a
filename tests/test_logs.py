"""Visits worked out by hand."""

import random
from datetime import datetime, timedelta, timezone

from tessera.plans import logs

SCHEMA = "ts timestamp, ip string, url string, bytes bigint"
START = datetime(2026, 3, 1, 10, 50)


def at(minutes):
    return START + timedelta(minutes=minutes)


def test_sessions_across_hours_and_valid_addresses(spark):
    rows = [(at(0), "10.2.3.4", "a", 1), (at(30), " 10.002.3.4\t", "a", None), (at(60), "010.2.3.4", None, 4),
            (at(91), "10.2.3.4", "b", 8), (at(300), "10.2.3.4", "b", 16), (at(1), "1.2.3.4.", "a", 1), (at(1), "1.2.3", "a", 1),
            (at(1), "1.2.3.256", "a", 1), (at(1), "1. 2.3.4", "a", 1), (at(1), None, "a", 1), (at(1), "1.2.3.4x", "a", 1)]
    got = sorted(tuple(r) for r in logs.visitor_sessions(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [("010.002.003.004", at(0), at(60), 3, 1, 5), ("010.002.003.004", at(91), at(91), 1, 1, 8),
                   ("010.002.003.004", at(300), at(300), 1, 1, 16)]


def test_sessions_of_a_busy_visitor_for_any_gap(spark):
    rnd = random.Random(3)
    minutes = sorted(rnd.choices(range(3000), k=150))
    df = spark.createDataFrame([(at(m), "10.0.0.1", str(m % 7), 1) for m in minutes], SCHEMA)
    for gap in (5, 30, 90, 200):
        want = []
        for m in minutes:
            if want and m - want[-1][-1] <= gap:
                want[-1].append(m)
            else:
                want.append([m])
        got = logs.visitor_sessions(df, f"{gap} minutes").orderBy("session_start").collect()
        assert [(r.session_start, r.session_end, r.visits, r.pages) for r in got] == [
            (at(s[0]), at(s[-1]), len(s), len({m % 7 for m in s})) for s in want]


def test_phone_last_seen_at_the_address(spark):
    """The traffic lines here are made up for the test."""
    def line(minute, phone, ip, upload="3"):
        ms = int(at(minute).replace(tzinfo=timezone.utc).timestamp() * 1000)
        return f"{ms}\t{phone}\td\t{ip}\th\tc\t1\t2\t{upload}\t4\t200"
    seen = [line(0, "p2", "010.002.003.004"), line(0, "p1", "10.2.3.4"), line(5, "p9", "10.2.3.4", "x"), line(200, "p3", " 10.2.3.4"),
            line(1, "p4", "10.2.3.5"), line(1, "p5", "10.2.3.256"), ""]
    asked = [(-1, "10.2.3.4", None), (0, "10.2.3.4", ("p1", 0)), (9, "10.2.3.4 ", ("p1", 0)), (199, "10.2.3.4", ("p1", 0)),
             (200, "10.2.3.4", ("p3", 200)), (9000, "10.2.3.4", ("p3", 200)), (9000, "10.2.3.4", ("p3", 200)), (9, "10.2.3.256", None),
             (9, None, None), (9, "10.2.3.6", None)]
    visits = spark.createDataFrame([(at(m), ip, "u", 1) for m, ip, _ in asked], SCHEMA)
    got = logs.visit_phones(visits, spark.createDataFrame([(s,) for s in seen], "line string")).collect()
    want = [(at(m), ip, "u", *((phone[0], line(phone[1], "", "").split("\t")[0]) if phone else (None, None))) for m, ip, phone in asked]
    assert sorted(map(str, want)) == sorted(str((*r[:4], r.seen_ms and str(r.seen_ms))) for r in got)


def outages(spark, rows):
    df = spark.createDataFrame([(START + timedelta(seconds=s), ip, status) for s, ip, status in rows], "ts timestamp, ip string, status int")
    seconds = [[t and int((t - START).total_seconds()) for t in (r.outage_start, r.outage_end, r.recovered)] + [r.failures, r.visitors]
               for r in logs.site_outages(df).collect()]
    return sorted(seconds)


def test_outages_between_successes(spark):
    rows = [(1, "a", 500), (2, "a", 503), (3, None, 500), (9, "a", 200), (9, "a", 500), (10, "a", 500), (11, "b", 500), (12, "a", 404),
            (20, "a", 500), (400, "a", 500), (400, "a", 500), (8000, "c", 500), (8001, "a", 304), (8002, "a", 500), (8100, "b", 500), (9000, "b", 500)]
    assert outages(spark, rows) == [[1, 3, 9, 3, 1], [20, 8000, 8001, 4, 2], [8002, 9000, None, 3, 2]]
    assert outages(spark, rows[:3]) == [[1, 3, None, 3, 1]]
    assert outages(spark, [(s, ip, 200) for s, ip, _ in rows]) == []
