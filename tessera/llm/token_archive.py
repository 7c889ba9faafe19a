"""Token archive: canonical Huffman codes of token ids in independent blocks with bit-offset checkpoints.

An archive is a folder with two Parquet tables:

``code``    ``id long, bits int``: the code length of each id. Codes are canonical: shorter first, then smaller id.
``blocks``  one row per block of whole documents, in ascending document order by ``part`` and ``block``:
            ``start`` (ids before it in its part), ``doc_ids``, ``lengths`` (ids of each document),
            ``checkpoints`` (bit offset of every 256th id of each document, as 64-bit little-endian
            integers) and ``payload``, in which each document begins with a new byte.
"""

from __future__ import annotations

import bisect
import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.storage import stored
from tessera.llm.tokens import encoder, slices
from tessera.session import work_dir

MAX_BITS = 20
LENGTH_BITS = 5
BLOCK_IDS = 1 << 18
STEP = 256
BLOCKS = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("start", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                    ("checkpoints", pa.binary()), ("payload", pa.binary())])
BLOCKS_DDL = ("part int, block int, start long, doc_ids array<long>, lengths array<long>, "
              "checkpoints binary, payload binary")


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` for the given positive counts (package-merge)."""
    n = len(counts)
    if n > 1 << max_bits:
        raise ValueError(f"{n} ids have no codes of {max_bits} bits")
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, np.int64)[order]
    row, single = leaves, [np.ones(n, bool)]
    for _ in range(max_bits - 1):
        pairs = row[:len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        by_weight = np.argsort(both, kind="stable")
        row = both[by_weight]
        single.append(by_weight < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(single):
        used = int(is_leaf[:take].sum())
        lengths[:used] += 1
        take = 2 * (take - used)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Code:
    """Canonical codes of ``ids`` with the given lengths, with tables to encode and decode them."""

    def __init__(self, ids: np.ndarray, bits: np.ndarray):
        order = np.lexsort((ids, bits))
        ids, bits = np.asarray(ids, np.int64)[order], np.asarray(bits, np.int64)[order]
        self.width = int(bits.max(initial=1))
        spans = 1 << (self.width - bits)  # table entries that start with each code
        codes = (np.cumsum(spans) - spans) >> (self.width - bits)
        size = int(ids.max(initial=0)) + 1
        self.bits, self.codes = np.zeros(size, np.uint8), np.zeros(size, np.uint64)
        self.bits[ids], self.codes[ids] = bits, codes.astype(np.uint64)
        # One number for each window of bits: the id and, in the lowest bits, the length of its code.
        rest = (1 << self.width) - int(spans.sum())
        self.entry = np.append(np.repeat(ids << LENGTH_BITS | bits, spans), np.ones(rest, np.int64)).astype(
            np.uint32 if size << LENGTH_BITS < 1 << 32 else np.uint64)

    def encode(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """For each document of ``ids``, its packed codes, first bit highest, and the bit offset of every 256th id."""
        lengths = np.asarray(lengths, np.int64)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        bits, codes = self.bits[ids], self.codes[ids]
        stop = np.cumsum(bits, dtype=np.int64)  # the bit behind each code
        total = np.append(0, stop)[ends]
        first_byte = np.concatenate([[0], np.cumsum((np.diff(total) + 7) // 8)])
        stop += np.repeat(8 * first_byte[:-1] - total[:-1], lengths)
        words = np.zeros(int(first_byte[-1]) // 8 + 2, np.uint64)
        if len(ids):
            word, shift = (stop - 1) >> 6, (-stop & 63).astype(np.uint64)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            words[word[first]] = np.bitwise_or.reduceat(codes << shift, first)
            cut = first[(stop[first] - bits[first]) >> 6 < word[first]]  # only the first code that ends in a word can begin before it
            words[word[cut] - 1] |= codes[cut] >> (np.uint64(64) - shift[cut])
        data = words.astype(">u8").tobytes()
        steps = -(-lengths // STEP)
        marks = np.repeat(ends[:-1] - STEP * (np.cumsum(steps) - steps), steps) + STEP * np.arange(steps.sum())
        own = (stop[marks] - bits[marks] - np.repeat(8 * first_byte[:-1], steps)).astype("<i8")
        last = np.concatenate([[0], np.cumsum(steps)])
        return ([data[a:b] for a, b in zip(first_byte, first_byte[1:])], [own[a:b].tobytes() for a, b in zip(last, last[1:])])

    def decode(self, payload: bytes, checkpoints: bytes, lengths: list[int]) -> np.ndarray:
        """The ids of a block of documents; one table lookup per step moves all checkpoints on by one id."""
        # Runs that end early go on into the zeros behind the payload.
        data = np.frombuffer(payload + bytes(STEP * self.width // 8 + 8), np.uint8).astype(np.uint32)
        window = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        at = np.frombuffer(checkpoints, "<i8").copy()
        out = np.empty((len(at), STEP), "<u4")
        for i in range(STEP):
            entry = self.entry[(window[at >> 3] >> (32 - self.width - (at & 7)).astype(np.uint32)) & ((1 << self.width) - 1)]
            out[:, i] = entry >> LENGTH_BITS
            at += entry & ((1 << LENGTH_BITS) - 1)
        lengths = np.asarray(lengths, np.int64)
        runs = -(-lengths // STEP)
        held = np.full(len(at), STEP)
        held[(np.cumsum(runs) - 1)[runs > 0]] = (lengths - STEP * (runs - 1))[runs > 0]  # the last run of each document
        return out[np.arange(STEP) < held[:, None]]


def tokenised(docs: DataFrame, tokenizer: str, end_id: int, id_column: str = "doc_id",
              text_column: str = "text") -> DataFrame:
    """``doc_id, ids, counts``: each whole text's ids and the end id, as little-endian unsigned 32-bit integers.

    Each task adds a row that has only ``counts``: how often it saw each id, as 64-bit integers.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches):
        total = np.zeros(0, np.int64)
        with encoder(tokenizer) as words:
            for batch in batches:
                for part in slices(batch):
                    ids = [i + end for i in words.encode(part.column(1).to_pylist())]
                    here = np.bincount(np.frombuffer(b"".join(ids), "<u4"))
                    if len(here) > len(total):
                        here, total = total, here
                    total[:len(here)] += here
                    yield pa.record_batch([part.column(0), pa.array(ids, pa.binary()), pa.nulls(len(ids), pa.binary())],
                                          ["doc_id", "ids", "counts"])
        yield pa.record_batch([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([total.astype("<i8").tobytes()], pa.binary())],
                              ["doc_id", "ids", "counts"])

    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(encode, "doc_id long, ids binary, counts binary")


def write_archive(tokens: DataFrame, path: str, max_bits: int = MAX_BITS) -> None:
    """Write the rows of ``tokenised`` as an archive in ascending order of ``doc_id``.

    Null document ids come first. Rows that share an id follow each other in the order of a hash of
    their ids. Ids must lie below the size of a vocabulary, as tables are indexed by them.
    """
    spark = tokens.sparkSession

    def count(batches):
        for batch in batches:
            for seen in batch.column(0).to_pylist():
                total = np.frombuffer(seen, "<i8")
                used = np.flatnonzero(total)
                yield pa.record_batch([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])

    # One row per id of the vocabulary.
    counts = (tokens.where("counts IS NOT NULL").select("counts").mapInArrow(count, "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").toPandas())
    ids, bits = counts["id"].to_numpy(np.int64), code_lengths(counts["n"].to_numpy(np.int64), max_bits)
    spark.createDataFrame(list(zip(ids.tolist(), bits.tolist())), "id long, bits int").coalesce(1).write.parquet(f"{path}/code")

    tokens = tokens.where("counts IS NULL")
    # Borders between parts, found from the document ids alone.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    borders = tokens.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [1.0])).first()[0] or []

    def pack(batches):
        code = Code(ids, bits)
        for batch in batches:
            for part in slices(batch, 200):
                texts = part.column(1).to_pylist()
                lengths = [len(t) // 4 for t in texts]
                payloads, checkpoints = code.encode(np.frombuffer(b"".join(texts), "<u4"), lengths)
                places = [0 if d is None else bisect.bisect_left(borders, d) for d in part.column(0).to_pylist()]
                yield pa.record_batch([pa.array(places, pa.int32()), part.column(0), part.column(2), pa.array(lengths, pa.int64()),
                                       pa.array(checkpoints, pa.binary()), pa.array(payloads, pa.binary())],
                                      ["place", "doc_id", "tie", "n", "checkpoints", "payload"])

    def blocks(batches):
        part, start, block, rows = TaskContext.get().partitionId(), 0, 0, []

        def merged():
            docs, lengths, checkpoints, payloads = zip(*rows)
            sizes = np.array([len(p) for p in payloads])
            offsets = np.concatenate([np.frombuffer(c, "<i8") + 8 * at for c, at in zip(checkpoints, np.cumsum(sizes) - sizes)])
            row = [part, block, start, docs, lengths, offsets.astype("<i8").tobytes(), b"".join(payloads)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, BLOCKS)], schema=BLOCKS)

        held = 0
        for batch in batches:
            for piece in slices(batch):
                for row in zip(*(piece.column(i).to_pylist() for i in (1, 3, 4, 5))):
                    rows.append(row)
                    held += row[1]
                    if held >= BLOCK_IDS:
                        yield merged()
                        start, block, held = start + held, block + 1, 0
                        rows.clear()
        if rows:
            yield merged()

    # Documents are coded before they move, which takes a quarter of the bytes.
    (tokens.select("doc_id", "ids", F.xxhash64("ids"))
     .mapInArrow(pack, "place int, doc_id long, tie long, n long, checkpoints binary, payload binary")
     .repartitionById(parts, "place").sortWithinPartitions("doc_id", "tie")
     .mapInArrow(blocks, BLOCKS_DDL).write.parquet(f"{path}/blocks"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document; ``start`` counts the ids of all documents before it."""
    table = spark.read.parquet(f"{path}/code").orderBy("id").toPandas()
    ids, bits = table["id"].to_numpy(np.int64), table["bits"].to_numpy(np.int64)
    blocks = spark.read.schema(BLOCKS_DDL).parquet(f"{path}/blocks")

    def decode(batches):
        code = Code(ids, bits)
        for batch in batches:
            for row in slices(batch, 1):
                part, _, start, docs, lengths, checkpoints, payload = (c[0].as_py() for c in row.columns)
                ends = np.cumsum(lengths)
                data = code.decode(payload, checkpoints, lengths).tobytes()
                starts = ends - lengths
                yield pa.record_batch(
                    [pa.array([part] * len(docs), pa.int32()), pa.array(docs, pa.int64()),
                     pa.array(start + starts, pa.int64()), pa.array(lengths, pa.int64()),
                     pa.array([data[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary())],
                    ["part", "doc_id", "start", "n_tokens", "ids"])

    sizes = blocks.groupBy("part").agg(
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    # One row per written part, so both the ordered sum and the broadcast stay small.
    before = sizes.select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return (blocks.mapInArrow(decode, "part int, doc_id long, start long, n_tokens long, ids binary")
            .join(F.broadcast(before), "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"))


def run_token_archive(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as a token archive and return each document's place and checksum from it."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = work_dir(spark, "token-archive")
    write_archive(stored(tokenised(docs, f"{folder}/byte_bpe_50k.json", 0), "tokens"), path)
    return read_archive(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
