"""Benchmark leaks by greedy string tiling: passages of a test item count in whatever order a document has them."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.tokens import slices

LEAST_WORDS = 5
COVERAGE = 0.5
BASE = 0x9E3779B97F4A7C15
FILTER_BITS = 26
# Letters and vowel signs of scripts that put no spaces between words: Thai, Lao, Myanmar, Khmer, Tai, kana, Han, Yi.
UNSPACED = ("\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ece\u0edc-\u0edf\u1000-\u103f\u1050-\u108f\u109a-\u109d\u1780-\u17d3\u1950-\u19cf"
            "\u1a20-\u1a7c\u3005-\u3007\u3041-\u309a\u309d-\u309f\u30a1-\u30fa\u30fc-\u30ff\u3105-\u312f\u31a0-\u31bf\u31f0-\u31ff"
            "\u3400-\u4dbf\u4e00-\u9fff\ua000-\ua48c\uf900-\ufaff\uff66-\uff9f\U00020000-\U000323af")
WORD = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]")


def rolling(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes, modulo 2**64, of all runs of ``length`` words; equal runs of any two texts hash alike."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    runs, size = words, 1
    for bit in bin(length)[3:]:  # a run is two halves, and one word more where the length is odd
        runs = runs[:-size] * np.uint64(pow(BASE, size, 1 << 64)) + runs[size:]
        size *= 2
        if bit == "1":
            runs = runs[:-1] * np.uint64(BASE) + words[size:]
            size += 1
    return runs


def words_of(text: str | None) -> list[str]:
    """The words of a text in lower case; each character of a script without spaces is a word."""
    text = (text or "").lower()
    return re.findall(r"\w+", text) if text.isascii() else WORD.findall(text)


def hashed(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def tiles(item: np.ndarray, text: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two sequences of word hashes: ``(start in item, start in text, length)``.

    The longest run that both still have unmarked is marked in both, again and again, until none of
    ``least`` words is left. The length is found by bisection, as parts of a common run are common.
    """
    item, text, found = item.copy(), text.copy(), []
    longest, mark = min(len(item), len(text)), 0
    while longest >= least:
        match, low, high = None, least, longest
        while low <= high:
            middle = (low + high) // 2
            _, a, b = np.intersect1d(rolling(item, middle), rolling(text, middle), return_indices=True)
            if len(a):
                first = np.argmin(a)
                match, low = (int(a[first]), int(b[first]), middle), middle + 1
            else:
                high = middle - 1
        if match is None:
            break
        found.append(match)
        a, b, longest = match
        # Marked words get numbers that no other word has, so no later run holds them.
        item[a:a + longest] = np.arange(mark, mark + longest, dtype=np.uint64)
        text[b:b + longest] = np.arange(mark + longest, mark + 2 * longest, dtype=np.uint64)
        mark += 2 * longest
    return found


def _seeds(items: DataFrame, least: int) -> DataFrame:
    """``item, seed, size``: each distinct run of ``least`` words of each test item, or all words of a shorter one."""
    def run(batches):
        for batch in batches:
            for part in slices(batch):
                words = [hashed(words_of(t)) for t in part.column(1).to_pylist()]
                sizes = [min(len(w), least) for w in words]
                runs = [np.unique(rolling(w, size)) if size else w for w, size in zip(words, sizes)]
                counts = [len(r) for r in runs]
                keys = np.repeat(part.column(0).to_numpy(), counts)
                yield pa.record_batch([pa.array(keys, pa.int64()),
                                       pa.array(np.concatenate([np.zeros(0, np.uint64), *runs]).view(np.int64)),
                                       pa.array(np.repeat(np.array(sizes, np.int32), counts))], ["item", "seed", "size"])

    return items.select("item", "text").mapInArrow(run, "item long, seed long, size int")


def _places(seeds: np.ndarray) -> list[np.ndarray]:
    """The three places of each seed in a Bloom filter of fixed size."""
    seeds = seeds.view(np.uint64)
    return [(seeds >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1) for shift in (0, 19, 38)]


def _filter(seeds: DataFrame) -> np.ndarray:
    """A Bloom filter of all seeds: 8 MB, however many there are; Spark merges it in words of 64 bits."""
    place = lambda shift: F.shiftrightunsigned("seed", shift).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    words = (seeds.select(F.explode(F.array(*map(place, (0, 19, 38)))).alias("place"))
             .groupBy(F.shiftright("place", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toPandas())
    table = np.zeros(1 << FILTER_BITS - 6, np.int64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return table.view(np.uint8)


def leaks(docs: DataFrame, benchmark: DataFrame, least: int = LEAST_WORDS, coverage: float = COVERAGE,
          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, item_id, coverage`` of each document that holds at least ``coverage`` of a test item's words.

    Words are compared without case and punctuation. Passages of ``least`` words or more count, in any
    order, each word once; an item of fewer words counts where a document has all of it in one run. In
    scripts without spaces each character is a word. Documents and items are joined on shared runs of
    ``least`` words, or of all words of a short item; a filter of fixed size first drops the runs that
    no item has. Then each pair is tiled.

    Null texts and items without words hold nothing and are never found. Rows with equal
    ids give one result for each distinct text, marked by ``text_key``, the text's ``xxhash64``.
    """
    spark = docs.sparkSession
    items = stored(benchmark.select(F.col("item_id").cast("long"), "text").filter(F.col("text").isNotNull())
                   .distinct().withColumn("item", F.xxhash64("item_id", "text")), "test-items")
    seeds = stored(_seeds(items, least), "seeds")
    known = spark.sparkContext.broadcast(_filter(seeds))
    sizes = [r["size"] for r in seeds.select("size").distinct().collect()]  # at most ``least`` of them

    def find(batches):
        bits, row = known.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch):
                found = []
                for doc, key, text in zip(*(c.to_pylist() for c in part.columns)):
                    words = hashed(words_of(text))
                    inside, shared = np.zeros(len(words), bool), []
                    for size in sizes:
                        runs = rolling(words, size)
                        hit = np.ones(len(runs), bool)
                        for place in _places(runs):
                            hit &= (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                        if hit.any():
                            inside |= np.convolve(hit, np.ones(size, int)) > 0
                            shared.append(runs[hit])
                    if shared:
                        # Only the words of such runs matter; a zero parts passages that are not neighbours.
                        gap = np.flatnonzero(np.diff(np.flatnonzero(inside)) > 1) + 1
                        passages = np.insert(words[inside], gap, np.uint64(0))
                        found.append((row, doc, key, np.unique(np.concatenate(shared)).view(np.int64), passages.view(np.int64)))
                        row += 1
                columns = list(zip(*found)) or [()] * 5
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (
                    pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())))],
                    ["row", "doc_id", "text_key", "seeds", "passages"])

    suspects = stored(docs.select(F.col(id_column).cast("long"), F.xxhash64(text_column), text_column).mapInArrow(
        find, "row long, doc_id long, text_key long, seeds array<long>, passages array<long>"), "suspects")
    pairs = (suspects.select("row", F.explode("seeds").alias("seed")).join(seeds, "seed")
             .select("row", "item").distinct())

    def tile(batches):
        for batch in batches:
            for part in slices(batch):
                shares = []
                for words, text in zip(part.column(3).to_pylist(), part.column(4)):
                    item = hashed(words_of(words))
                    text = text.values.to_numpy().view(np.uint64)
                    shares.append(sum(t[2] for t in tiles(item, text, min(least, len(item)))) / len(item))
                yield pa.record_batch([*part.columns[:3], pa.array(shares, pa.float64())],
                                      ["doc_id", "text_key", "item_id", "coverage"])

    return (pairs.join(suspects.select("row", "doc_id", "text_key", "passages"), "row").join(items, "item")
            .select("doc_id", "text_key", "item_id", "text", "passages")
            .mapInArrow(tile, "doc_id long, text_key long, item_id long, coverage double")
            .filter(F.col("coverage") >= coverage)
            .groupBy("doc_id", "item_id", "text_key").agg(F.max("coverage").alias("coverage"))
            .select("doc_id", "item_id", "coverage", "text_key"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no test item; all columns are kept.

    What leaks is stored first, so that Spark knows its size and, where it is small, moves no document.
    """
    found = stored(leaks(docs, benchmark).select(F.col("text_key").alias("_leaked_text")).distinct(), "leaked-texts")
    return docs.join(found, F.xxhash64("text") == F.col("_leaked_text"), "left_anti")


def run_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the share of its words that they hold."""
    return leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
