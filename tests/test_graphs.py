import os

from tessera.plans import graphs

TREE = "id bigint, parent_id bigint, name string"


def test_category_paths_two_rounds(spark):
    tree = spark.createDataFrame([(1, 0, "a"), (2, 1, "b"), (3, 2, "c"), (4, 3, "d"), (5, 0, "e"),
                                  (6, 9, "f")], TREE)
    got = {tuple(r) for r in graphs.category_paths(tree, 2).collect()}
    assert got == {(3, 0, "a-b-c"), (4, 3, "d"), (5, 0, "e"), (6, 9, "f")}


def test_full_paths_equal_repeated_folds(spark):
    rows = [(1, 0, "a"), (2, 1, "b"), (3, 2, "c"), (4, 3, None), (5, 0, "e"), (6, 9, "f"),
            (7, 6, "g"), (8, 8, "self"), (9, 10, "x"), (10, 9, "y"), (11, 1, "k"), (12, 0, None)]
    tree = spark.createDataFrame(rows, TREE)
    folded = {tuple(r) for r in graphs.category_paths(tree, 8).collect()}
    full = {tuple(r) for r in graphs.category_full_paths(tree).collect()}
    assert full == folded
    assert (4, 0, "a-b-c-") in full and (11, 0, "a-k") in full


def test_common_friends_example(spark):
    follows = spark.createDataFrame([("p", "x,y"), ("q", "y, x,z,"), ("r", "z"), ("r", "z")],
                                    "person string, friends string")
    got = {tuple(r) for r in graphs.common_friends(follows).collect()}
    assert got == {("p", "q", "x,y"), ("q", "r", "z")}


def test_common_friends_salting_changes_nothing(spark):
    people = [(f"u{i:03d}", ",".join(f"c{j}" for j in range(5) if (i + j) % 3)) for i in range(60)]
    follows = spark.createDataFrame(people, "person string, friends string")
    plain = {tuple(r) for r in graphs.common_friends(follows, chunk=10_000).collect()}
    salted = {tuple(r) for r in graphs.common_friends(follows, chunk=4).collect()}
    assert plain == salted and len(plain) > 100


def test_mutual_follows(spark):
    follows = spark.createDataFrame([("a", "b,c,a"), ("b", "a"), ("c", "d")],
                                    "person string, friends string")
    assert {tuple(r) for r in graphs.mutual_follows(follows).collect()} == {("a", "b")}


def test_full_paths_of_deep_trees_beside_cycles(spark):
    chain = [(i, i - 1, f"n{i}") for i in range(1, 41)]
    cycles = [(100 + i, 100 + (i + 1) % 30, "c") for i in range(30)] + [(200, 105, "below"), (201, None, "x")]
    got = {r.id: r for r in graphs.category_full_paths(spark.createDataFrame(chain + cycles, TREE)).collect()}
    assert got[40].path == "-".join(f"n{i}" for i in range(1, 41)) and got[40].parent_id == 0
    assert {tuple(r) for i, r in got.items() if i != 40} == set(cycles)


def test_follow_influence_solves_its_equations(spark):
    follows = spark.createDataFrame([("a", "b, c,,a"), ("a", "b"), ("b", "c"), ("c", "a"), ("d", ""), ("e", "c,x")],
                                    "person string, friends string")
    rows = {r.handle: r for r in graphs.follow_influence(follows).collect()}
    edges = {"a": "bc", "b": "c", "c": "a", "d": "", "e": "cx", "x": ""}
    score = dict.fromkeys(edges, 1 / 6)
    for _ in range(300):
        idle = sum(score[h] for h in edges if not edges[h])
        score = {h: 0.15 / 6 + 0.85 * (idle / 6 + sum(score[u] / len(edges[u]) for u in edges if h in edges[u])) for h in edges}
    assert rows.keys() == edges.keys()
    assert all(abs(rows[h].score - score[h]) < 1e-9 for h in edges)
    assert {h: r.followers for h, r in rows.items()} == {"a": 1, "b": 1, "c": 3, "d": 0, "e": 0, "x": 1}
    assert graphs.follow_influence(follows.limit(0)).count() == 0


def test_rounds_of_follow_influence_do_not_move_names(spark):
    graphs.ensure_checkpoint_dir(spark)
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    size = lambda: sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files)
    names = [f"{i}" * 20_000 for i in range(10, 30)]
    follows = spark.createDataFrame([(a, b) for a, b in zip(names, names[1:])], "person string, friends string")
    before = size()
    assert graphs.follow_influence(follows).count() == len(names)
    assert size() - before < 3 * sum(map(len, names))


def test_follow_both_ways(spark):
    rows = [("a", "b,c"), ("b", "b, a"), ("a", "b"), ("c", "c"), ("d", "a"), ("e", None)]
    got = graphs.follow_both_ways(spark.createDataFrame(rows, "person string, friends string")).collect()
    assert sorted(r.handle for r in got) == ["a", "b"]


def test_follow_circles(spark):
    rows = [("a", "b"), ("b", "a,c, b"), ("c", "b"), ("d", "a"), ("y", "x,x"), ("x", "y"), ("z", "")]
    got = {tuple(r) for r in graphs.follow_circles(spark.createDataFrame(rows, "person string, friends string")).collect()}
    assert got == {("a", "a", 3, 1), ("b", "a", 3, 2), ("c", "a", 3, 1), ("x", "x", 2, 1), ("y", "x", 2, 1)}
    assert graphs.follow_circles(spark.createDataFrame(rows[3:4], "person string, friends string")).count() == 0


def test_circle_of_a_long_chain_in_any_order(spark):
    names = [f"{i * 37 % 101:03d}" for i in range(101)]
    chain = [(a, b) for a, b in zip(names, names[1:])] + [(b, a) for a, b in zip(names, names[1:])]
    got = graphs.follow_circles(spark.createDataFrame(chain, "person string, friends string")).collect()
    assert {(r.handle, r.circle, r.size) for r in got} == {(n, "000", 101) for n in names}
