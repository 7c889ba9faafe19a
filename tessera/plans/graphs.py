"""Follow-graph and category-tree analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import split_items
from tessera.operators.joins import join_pairs
from tessera.operators.ranking import top_n_per_group
from tessera.session import ensure_checkpoint_dir
from tessera.sources.tables import table

LINKS_PER_TASK = 200_000  # of the follow graph, in each round of scoring

# ------------------------------------------------------------ follow graph


def follow_edges(follows: DataFrame) -> DataFrame:
    """Distinct directed edges ``person -> friend`` from adjacency lines.

    Items are split on ',', trimmed and empty ones dropped; repeated lines,
    repeated items and several lines of one person give each edge once.
    """
    return (follows.select("person", F.explode(split_items("friends", ",")).alias("friend"))
            .distinct())


def common_friends(follows: DataFrame, chunk: int = 2048) -> DataFrame:
    """For every two people (a < b) following at least one same handle, those handles.

    The pairs come from a self-join of the edges on the followed handle; a
    handle followed by very many people is split into salted chunks (see
    :func:`join_pairs`) so no single task produces all of its pairs.
    """
    pairs = join_pairs(follow_edges(follows), group="friend", item="person",
                       left="user_a", right="user_b", chunk=chunk)
    return pairs.groupBy("user_a", "user_b").agg(
        F.array_join(F.sort_array(F.collect_list("friend")), ",").alias("common"))


def mutual_follows(follows: DataFrame) -> DataFrame:
    """Unordered pairs (a < b) where a follows b and b follows a."""
    e = follow_edges(follows)
    a = e.alias("a")
    b = e.alias("b")
    cond = ((F.col("a.person") == F.col("b.friend")) & (F.col("a.friend") == F.col("b.person"))
            & (F.col("a.person") < F.col("a.friend")))
    return a.join(b, cond).select(F.col("a.person").alias("user_a"),
                                  F.col("a.friend").alias("user_b"))


def follow_both_ways(follows: DataFrame) -> DataFrame:
    """Handles that follow someone else and are followed by someone else, each once."""
    edges = follow_edges(follows).where("person != friend")
    return edges.select(F.col("person").alias("handle")).intersect(edges.select("friend"))


def follow_suggestions(follows: DataFrame, k: int = 10) -> DataFrame:
    """For each person, the k handles followed by most of those the person follows, and not yet by the person."""
    edges = follow_edges(follows)
    onward = edges.select(F.col("person").alias("friend"), F.col("friend").alias("suggestion"))
    counts = (edges.join(onward, "friend").where(F.col("suggestion") != F.col("person"))
              .groupBy("person", "suggestion").agg(F.count(F.lit(1)).alias("n")))
    known = edges.select("person", F.col("friend").alias("suggestion"))
    ranked = top_n_per_group(counts.join(known, ["person", "suggestion"], "left_anti"), ["person"],
                             [F.col("n").desc(), F.col("suggestion")], k)
    return ranked.select("person", "suggestion", "n", F.col("rank").cast("int"))


def follow_influence(follows: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """``handle, followers, score``: PageRank over all persons and followed handles; scores sum to 1.

    Those who follow nobody share their score among all. Rounds go on until the scores change by
    less than ``tolerance`` in all. Handles are numbered, and whom each follows stays where it is: a round
    moves only numbers and scores. Only sums come to the driver.
    """
    ensure_checkpoint_dir(follows.sparkSession)
    edges = follow_edges(follows).where(F.col("person") != F.col("friend")).persist()
    handles = (follows.select(F.col("person").alias("handle"), F.lit(0).alias("n")).union(edges.select("friend", F.lit(1)))
               .groupBy("handle").agg(F.sum("n").alias("followers"))
               .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    n, n_links = handles.agg(F.count(F.lit(1)), F.coalesce(F.sum("followers"), F.lit(0))).first()
    n = max(1, n)
    friends = (edges.join(handles.select(F.col("handle").alias("friend"), "id"), "friend")
               .groupBy("person").agg(F.collect_list("id").alias("friends")))
    links = (handles.join(friends, F.col("handle") == F.col("person"), "left")
             .select("id", F.coalesce("friends", F.array().cast("array<bigint>")).alias("friends"))
             .repartition(1 + (n + n_links) // LINKS_PER_TASK, "id").persist())
    # Each handle sends a share of its score to all whom it follows, and the score itself to its own row.
    shares = F.transform("friends", lambda f: F.struct(
        f.alias("id"), (F.col("score") / F.size("friends")).alias("received"), F.lit(0.0).alias("before")))
    own = F.array(F.struct("id", F.lit(0.0).alias("received"), F.col("score").alias("before")))
    scores, change = handles.select("id", F.lit(1.0 / n).alias("score")), 1.0
    while change > tolerance:
        moved = (links.join(scores.hint("shuffle_hash"), "id").select(F.inline(F.concat(shares, own)))
                 .groupBy("id").agg(F.sum("received").alias("received"), F.sum("before").alias("before")).checkpoint())
        kept_back = 1.0 - (moved.agg(F.sum("received")).first()[0] or 0.0)
        after = moved.withColumn("score", (1 - damping) / n + damping * (F.col("received") + kept_back / n))
        change = after.agg(F.sum(F.abs(F.col("score") - F.col("before")))).first()[0] or 0.0
        scores = after.select("id", "score")
    links.unpersist()
    edges.unpersist()
    return handles.join(scores, "id").select("handle", "followers", "score")


def joined_by_chains(pairs: DataFrame) -> DataFrame:
    """``handle, circle`` for every handle in ``pairs`` (``a < b``); the circle is the smallest handle that a chain reaches.

    Each round links every handle's larger neighbours to the smallest handle near it, then its smaller ones, until each
    handle is linked to the smallest of its circle alone. The number of rounds grows with the logarithm of the longest chain.
    """
    ensure_checkpoint_dir(pairs.sparkSession)

    def linked(near: DataFrame, larger: bool) -> DataFrame:
        smallest = near.groupBy("handle").agg(F.least("handle", F.min("other")).alias("least"))
        moved = near.where((F.col("other") > F.col("handle")) == F.lit(larger)).join(smallest, "handle").select("other", "least")
        if not larger:
            moved = moved.union(smallest)
        return moved.toDF("handle", "other").where("handle != other").distinct()

    up = pairs.select(F.col("b").alias("handle"), F.col("a").alias("other")).checkpoint()
    before, now = None, ()
    while now != before:
        both = up.union(up.select("other", "handle"))
        up = linked(linked(both, True), False).checkpoint()
        before, now = now, up.agg(F.count(F.lit(1)), F.sum(F.xxhash64("handle", "other").cast("decimal(38,0)"))).first()
    return up.toDF("handle", "circle").union(up.select("other", "other").distinct())


def follow_circles(follows: DataFrame) -> DataFrame:
    """``handle, circle, size, friends``: circles of people joined by chains of mutual follows.

    A circle is named by its smallest handle. Handles that nobody follows back are left out.
    """
    ensure_checkpoint_dir(follows.sparkSession)
    mutual = (follow_edges(follows).where("person != friend")
              .groupBy(F.least("person", "friend").alias("a"), F.greatest("person", "friend").alias("b"))
              .agg(F.count(F.lit(1)).alias("n")).where("n = 2").select("a", "b").checkpoint())
    circles = joined_by_chains(mutual)
    sizes = circles.groupBy("circle").agg(F.count(F.lit(1)).alias("size"))
    friends = (mutual.select(F.col("a").alias("handle")).union(mutual.select("b"))
               .groupBy("handle").agg(F.count(F.lit(1)).alias("friends")))
    return circles.join(friends, "handle").join(sizes, "circle").select("handle", "circle", "size", "friends")


# ----------------------------------------------------------- category tree


def _nodes(tree: DataFrame) -> DataFrame:
    return tree.select("id", "parent_id", F.coalesce("name", F.lit("")).alias("path"))


def fold_round(nodes: DataFrame) -> DataFrame:
    """One fold: children of roots become roots named 'root-child'; roots with children go.

    Roots are rows with ``parent_id`` 0. Every other row passes unchanged.
    """
    roots = nodes.where(F.col("parent_id") == 0).select(
        F.col("id").alias("_rid"), F.col("path").alias("_rpath"))
    parents = nodes.where(F.col("parent_id") != 0).select(
        F.col("parent_id").alias("_rid")).distinct()
    with_root = nodes.join(roots, nodes["parent_id"] == roots["_rid"], "left")
    lifted = with_root.select(
        "id",
        F.when(F.col("_rid").isNotNull(), F.lit(0)).otherwise(F.col("parent_id"))
        .cast("bigint").alias("parent_id"),
        F.when(F.col("_rid").isNotNull(), F.concat_ws("-", "_rpath", "path"))
        .otherwise(F.col("path")).alias("path"))
    # A root that has a child disappears; its children were lifted above.
    with_children = parents.join(roots.select("_rid"), "_rid", "left_semi")
    return lifted.join(with_children, (lifted["parent_id"] == 0)
                       & (lifted["id"] == with_children["_rid"]), "left_anti")


def category_paths(tree: DataFrame, rounds: int = 2) -> DataFrame:
    """Apply :func:`fold_round` ``rounds`` times to ``(id, parent_id, name)`` rows.

    Each round reads the previous result three times, so the lineage is cut
    with a checkpoint after every round to keep plans small.
    """
    ensure_checkpoint_dir(tree.sparkSession)
    nodes = _nodes(tree)
    for _ in range(rounds):
        nodes = fold_round(nodes).checkpoint(eager=True)
    return nodes


def _climb(nodes: DataFrame, separator: str) -> DataFrame:
    """``id, path`` of every node whose parents lead to a root, its ancestors' paths before its own.

    Each open node knows an ancestor and the path below it. A round closes the
    nodes whose ancestor is closed and moves the others on to their ancestor's
    ancestor, so the distance doubles. Round k closes all depths up to 2^k:
    a round that closes none is the last. Nodes whose ancestor does not exist
    drop out.
    """
    closed = nodes.where(F.col("parent_id") == 0).select("id", "path")
    waiting = nodes.where(F.col("parent_id") != 0).select("id", F.col("parent_id").alias("anc"), "path")
    while True:
        ends = closed.select(F.col("id").alias("anc"), F.col("path").alias("_above"))
        joined = F.concat("_above", F.lit(separator), "path").alias("path")
        new = waiting.join(ends, "anc").select("id", joined).checkpoint(eager=True)
        if new.isEmpty():
            return closed
        up = waiting.select(F.col("id").alias("anc"), F.col("anc").alias("_next"),
                            F.col("path").alias("_above"))
        waiting = (waiting.join(ends, "anc", "left_anti").join(up, "anc")
                   .select("id", F.col("_next").alias("anc"), joined).checkpoint(eager=True))
        closed = closed.unionByName(new)


def category_full_paths(tree: DataFrame) -> DataFrame:
    """The fold repeated until nothing changes, computed by pointer jumping.

    A tree of depth d needs about log2(d) rounds rather than d. A node whose
    parents lead to a root keeps its full path if it has no children and
    disappears otherwise. Orphans, nodes on parent cycles and their descendants
    stay as they are; they are told apart by ids alone first, so that no path
    grows around a cycle.
    """
    ensure_checkpoint_dir(tree.sparkSession)
    nodes = _nodes(tree)
    reached = _climb(nodes.withColumn("path", F.lit("")), "").select("id").checkpoint(eager=True)
    paths = _climb(nodes.join(reached, "id", "left_semi"), "-")
    has_child = nodes.select(F.col("parent_id").alias("id")).distinct()
    leaves = (paths.join(has_child, "id", "left_anti")
              .select("id", F.lit(0).cast("bigint").alias("parent_id"), "path"))
    return leaves.unionByName(nodes.join(reached, "id", "left_anti").select("id", "parent_id", "path"))


# ------------------------------------------------------ jobs over a folder


def run_common_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    return common_friends(table(spark, data_dir, "follows"))


def run_mutual_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    return mutual_follows(table(spark, data_dir, "follows"))


def run_follow_both_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    return follow_both_ways(table(spark, data_dir, "follows"))


def run_category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_paths(table(spark, data_dir, "category_tree"))


def run_category_full_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_full_paths(table(spark, data_dir, "category_tree"))


def run_follow_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    return follow_suggestions(table(spark, data_dir, "follows"))


def run_follow_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    return follow_influence(table(spark, data_dir, "follows"))


def run_follow_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    return follow_circles(table(spark, data_dir, "follows"))
