"""SimHash near-duplicates through an inverted index on the byte positions of the fingerprints."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.storage import stored
from tessera.llm.tokens import slices

SHINGLE, DISTANCE, SEED = 4, 4, 42
# Twenty triples of byte positions, of which any four positions hold at least one. With the positions in groups
# 0-2, 3-5 and 6-7, a triple lies in one group, or two of it lie in one group and the third in the next.
GROUPS_OF_TRIPLE = {(0, 0, 0), (1, 1, 1), (0, 0, 1), (1, 1, 2), (0, 2, 2)}
TRIPLES = tuple(t for t in combinations(range(8), 3) if tuple(i // 3 for i in t) in GROUPS_OF_TRIPLE)
TILE_ROWS = 2048


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of the word shingles of a text, each counted as often as it occurs; 0 without words."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1].tolist()
    spans = list(zip(starts, ends[size - 1:].tolist()))
    digest, ones = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for at in range(0, len(spans), 100_000):
        hashes = b"".join([digest(line[a:b], SEED) for a, b in spans[at:at + 100_000]])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id, row_key, fp``: each document's fingerprint as a signed long, and a hash of its id and text."""
    def run(batches):
        for batch in batches:
            for part in slices(batch):
                found = [fingerprint(t, shingle) for t in part.column(2).to_pylist()]
                yield pa.record_batch([part.column(0), part.column(1), pa.array(found, pa.int64())],
                                      ["doc_id", "row_key", "fp"])

    doc_id = F.col(id_column).cast("long")
    return docs.select(doc_id, F.xxhash64(doc_id, text_column), text_column).mapInArrow(
        run, "doc_id long, row_key long, fp long")


def _forest(stop: np.ndarray, fps: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that join what is linked within each posting list, without a second path between any two rows.

    Rows of a list follow each other; ``stop`` is where each row's list ends. Step ``s`` compares
    every row with the one ``s`` places on, for all lists at once.
    """
    parent = np.arange(len(fps))
    root, edges = parent.copy(), []

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    rows, step = parent.copy(), 1
    while len(rows := rows[rows + step < stop[rows]]):
        differ = fps[rows] ^ fps[rows + step]
        shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)  # positional bytes of both
        near = (shared >= 8 - distance) & (root[rows] != root[rows + step])
        near[near] = np.bitwise_count(differ[near].view(np.uint64)) <= distance
        for i in rows[near].tolist():
            a, b = top(i), top(i + step)
            if a != b:
                parent[b] = a
                edges.append((i, i + step))
        if near.any():
            root = parent.copy()
            while (root[root] != root).any():
                root = root[root]
        step += 1
    found = np.array(edges, np.int64).reshape(-1, 2)
    return fps[found[:, 0]], fps[found[:, 1]]


def links(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Edges ``a, b`` that connect all fingerprints ``fp`` within ``distance`` bits, up to 4.

    Such a pair shares at least ``8 - distance`` of its eight bytes. Fingerprints are posted under the
    triples of bytes of which one must agree, so lists stay short for billions of fingerprints; within a posting list the shared bytes of each pair are
    tallied, pairs with enough of them are verified, and of these a spanning forest is kept. A long
    list is cut into parts, and each two parts meet in a task of their own.
    """
    if not 0 <= distance <= 4:
        raise ValueError("the byte index finds distances of 0 to 4 bits")
    byte = lambda i: F.shiftrightunsigned("fp", 8 * i).bitwiseAND(F.lit(255))
    postings = distinct.select("fp", F.explode(F.array(*[
        (F.lit(n << 24) + byte(a) * 65536 + byte(b) * 256 + byte(c)).cast("int")
        for n, (a, b, c) in enumerate(TRIPLES)])).alias("key"))
    parts = postings.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select(
        "key", F.ceil(F.col("n") / (TILE_ROWS // 2)).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    tiles = (postings.join(parts, "key").withColumn("own", own).withColumn("other", other)
             .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fp"))

    def run(batches):
        held = None
        for batch in batches:
            columns = [batch.column(i).to_numpy() for i in range(4)]
            if held is not None:
                columns = [np.concatenate(c) for c in zip(held, columns)]
            *tile, fps = columns
            new = np.flatnonzero(np.any([np.diff(c) != 0 for c in tile], axis=0)) + 1
            last = int(new[-1]) if len(new) else 0  # the last list may go on in the next batch
            held = [c[last:] for c in columns]
            if last:
                stops = np.repeat(new, np.diff(new, prepend=0))
                yield pa.record_batch(list(map(pa.array, _forest(stops, fps[:last], distance))), ["a", "b"])
        if held is not None:
            fps = held[-1]
            yield pa.record_batch(list(map(pa.array, _forest(np.full(len(fps), len(fps)), fps, distance))), ["a", "b"])

    return (tiles.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "fp")
            .mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id``: documents whose fingerprints are linked by near ones share a component.

    Two more columns serve joins: ``row_key``, ``xxhash64`` of id and text, and ``component``, never null.

    A component's id is its smallest document id. Documents without words have fingerprint zero and
    are linked like any other. Rows with equal ids each give a row; a null id stays null, counts for
    linking, and names no component unless all ids of the component are null.
    """
    prints = stored(fingerprints(docs, shingle, id_column, text_column), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    groups = components(stored(links(distinct.select("fp"), distance), "links"))
    of_fp = stored(distinct.join(groups, distinct.fp == groups.node, "left")
                   .select("fp", F.coalesce("component", "fp").alias("component"), "least"), "groups")
    names = of_fp.groupBy("component").agg(F.min("least").alias("component_id"))
    named = of_fp.join(names, "component").select("fp", "component", "component_id")
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "row_key", "component")


def one_of_each(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The documents without near-duplicates: of each component, the row with the smallest ``doc_id`` stays.

    Rows without an id stay only if no row of their component has one. Of identical rows one stays.
    All columns of ``docs`` are kept.
    """
    first = (near_duplicates(docs, shingle, distance).groupBy("component")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("row"))
             .select(F.col("row.row_key").alias("_kept_row")))
    return (docs.join(first, F.xxhash64(F.col("doc_id").cast("long"), "text") == F.col("_kept_row"))
            .dropDuplicates(["_kept_row"]).select(docs.columns))


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash of four-word shingles within four bits."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
