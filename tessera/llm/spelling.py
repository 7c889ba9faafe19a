"""Variant spellings of words, found with k-d trees over letter counts.

One inserted, deleted or replaced letter changes the letter counts of a word by two at most: one letter is gained,
one is lost, or both. A tree whose boxes bound the count of each letter therefore leads a word to the few boxes that
its variants can lie in, one pair of word lengths at a time, where the order of the letters decides. The upper part
of the tree deals the words to tasks, and each task grows the rest below its own box.
"""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.tokens import slices

MIN_LETTERS, MIN_COUNT = 5, 3
DROPPED_OF = 97
COUNTED_BYTES = 64 << 20
SAMPLED_WORDS = 100_000  # from which the upper part of the tree is grown; it decides where words go, not what is found
TASK_WORDS = 16_384
LEAF_WORDS = 12
RUNS = re.compile(rb"(?:[a-z]+|\xc3[\x80-\xbf])+")  # in lower-cased UTF-8: a to z and the letters from U+00C0 to U+00FF
LETTERS = 26 + 64
ONES, SEVENS, TOPS = (np.uint64(int(byte * 8, 16)) for byte in ("11", "7f", "80"))


def word_counts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``word, n`` for each part of the table; the counts of equal words are still to be added."""
    def count(batches):
        counts, held = Counter(), 0

        def counted():
            words = [w for w in counts if counts[w] > 0 and len(w) >= MIN_LETTERS]
            yield from pa.table({"word": pa.array(words, pa.binary()).cast(pa.string()),
                                 "n": pa.array([counts[w] for w in words], pa.int64())}).to_batches(1 << 17)

        for batch in batches:
            for part in slices(batch):
                for doc, text in zip(*(c.to_pylist() for c in part.columns)):
                    words, before = RUNS.findall(text.lower()), crc32(b"%s:" % doc)
                    counts.update(words)
                    for word in set(words):
                        code = crc32(word, before)
                        if code % DROPPED_OF == 0:  # this word loses a letter in this document
                            letters, n = word.decode(), words.count(word)
                            at = code % len(letters)
                            counts[word] -= n
                            counts[(letters[:at] + letters[at + 1:]).encode()] += n
                    held += len(text)
                    if held >= COUNTED_BYTES:
                        yield from counted()
                        counts, held = Counter(), 0
        if counts:
            yield from counted()

    as_bytes = [F.coalesce(F.col(c).cast("string"), F.lit("")).cast("binary") for c in (id_column, text_column)]
    return docs.select(*as_bytes).mapInArrow(count, "word string, n long")


def letter_counts(words: list[bytes]) -> np.ndarray:
    """How often each letter occurs in each word (in Latin-1)."""
    sizes = np.array([len(w) for w in words], np.int64)
    letters = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
    column = np.where(letters < 128, letters - 97, letters - 192 + 26)
    row = np.repeat(np.arange(len(words)), sizes)
    return np.bincount(row * LETTERS + column, minlength=len(words) * LETTERS).reshape(-1, LETTERS).astype(np.int32)


def grow(counts: np.ndarray, rows: np.ndarray, leaf: int):
    """A k-d tree: ``(letter, limit, rest, more)``, with more than ``limit`` of the letter in ``more``, or the rows of a leaf."""
    if len(rows) <= leaf:
        return rows
    here = counts[rows]
    letter = int(here.var(axis=0).argmax())
    column = here[:, letter]
    limit = min(int(np.median(column)), int(column.max()) - 1)
    more = column > limit
    if more.all() or not more.any():  # the same letters in all
        return rows
    return letter, limit, grow(counts, rows[~more], leaf), grow(counts, rows[more], leaf)


def reached(tree, counts: np.ndarray, gains: int, losses: int):
    """The leaves whose box each row reaches by gaining and losing that many letters at most: yields leaf and rows."""
    none = np.zeros(len(counts), np.int32)
    todo = [(tree, np.arange(len(counts)), none, none, {}, {})]
    while todo:
        node, rows, gained, lost, low, high = todo.pop()
        if not len(rows):
            continue
        if not isinstance(node, tuple):
            yield node, rows
            continue
        letter, limit, rest, more = node
        own = counts[rows, letter]
        to_lose = lost + np.maximum(own - limit, 0) - (np.maximum(own - high[letter], 0) if letter in high else 0)
        to_gain = gained + np.maximum(limit + 1 - own, 0) - np.maximum(low.get(letter, 0) - own, 0)
        a, b = to_lose <= losses, to_gain <= gains
        todo.append((rest, rows[a], gained[a], to_lose[a], low, high | {letter: limit}))
        todo.append((more, rows[b], to_gain[b], lost[b], low | {letter: limit + 1}, high))


class Words:
    """Words of one length, with their letters as 64-bit numbers and a sum over their letters."""

    def __init__(self, words: list[bytes]):
        self.size = len(words[0])
        width = -(-self.size // 8) * 8
        self.letters = np.array(words, f"S{width}").view(np.uint8).reshape(len(words), width)
        self.packed = self.letters.view(np.uint64)
        self.counts = letter_counts(words)
        classes = np.uint64(1) << (np.arange(LETTERS, dtype=np.uint64) % np.uint64(16) * np.uint64(4))
        self.sum = (self.counts.astype(np.uint64) * classes).sum(axis=1)


def one_edit(a: Words, i: np.ndarray, b: Words, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those pairs of rows ``i`` of ``a`` and ``j`` of ``b`` that differ by exactly one letter."""
    if a.size == b.size:
        differ = 0
        for column in range(a.packed.shape[1]):
            x = a.packed[i, column][:, None] ^ b.packed[j, column]
            differ = differ + np.bitwise_count(((x & SEVENS) + SEVENS | x) & TOPS)  # bytes that are not zero
        found, with_ = np.nonzero(differ == 1)
        return i[found], j[with_]
    more = b.sum[j] - a.sum[i][:, None] if b.size > a.size else a.sum[i][:, None] - b.sum[j]
    found, with_ = np.nonzero((more & (more - np.uint64(1)) == 0) & (more & ONES != 0))  # the sum of one letter
    i, j = i[found], j[with_]
    short, long = (a.letters[i, :a.size], b.letters[j, :b.size]) if b.size > a.size else (b.letters[j, :b.size], a.letters[i, :a.size])
    before = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    after = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    same = before + after >= short.shape[1]
    return i[same], j[same]


def _near(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: every pair of words that differ by one letter, in both directions."""
    total = words.count()
    sample = [r.word.encode("latin-1") for r in words.orderBy(F.xxhash64("word")).limit(SAMPLED_WORDS).select("word").collect()]
    upper = grow(letter_counts(sample), np.arange(len(sample)), max(TASK_WORDS * len(sample) // max(total, 1), 8))
    boxes = []

    def numbered(node):
        if isinstance(node, tuple):
            return (*node[:2], numbered(node[2]), numbered(node[3]))
        boxes.append(node)
        return len(boxes) - 1

    upper = numbered(upper)

    def deal(batches):
        for batch in batches:
            counts = letter_counts([w.encode("latin-1") for w in batch.column(0).to_pylist()])
            for moves, asks in ((0, False), (1, True)):
                for box, rows in reached(upper, counts, moves, moves):
                    part = batch.take(pa.array(rows))
                    yield pa.record_batch([pa.array(np.full(len(rows), box, np.int32)), pa.array(np.full(len(rows), asks)), *part.columns],
                                          ["box", "asks", "word", "n"])

    def search(batches):
        box, own, trees, asked = None, {}, {}, []

        def by_length(rows):
            groups = {}
            for word, n in rows:
                groups.setdefault(len(word), ([], []))[0].append(word)
                groups[len(word)][1].append(n)
            return {size: (Words(w), w, np.array(n, np.int64)) for size, (w, n) in groups.items()}

        def found():
            for size, (asking, asking_words, _) in by_length(asked).items():
                for other, gains, losses in ((size - 1, 0, 1), (size, 1, 1), (size + 1, 1, 0)):
                    if other not in own:
                        continue
                    if isinstance(own[other], list):
                        own[other] = by_length(own[other])[other]
                        trees[other] = grow(own[other][0].counts, np.arange(len(own[other][1])), LEAF_WORDS)
                    held, held_words, n = own[other]
                    pairs = [one_edit(asking, rows[at:at + 50_000], held, leaf)
                             for leaf, rows in reached(trees[other], asking.counts, gains, losses) for at in range(0, len(rows), 50_000)]
                    i, j = (np.concatenate(c) for c in zip(*pairs)) if pairs else ([], [])
                    if len(i):
                        yield pa.record_batch({"word": [asking_words[k].decode("latin-1") for k in i.tolist()],
                                               "near": [held_words[k].decode("latin-1") for k in j.tolist()], "near_n": n[j]})
            asked.clear()

        # The words of a box come first, then those that ask for variants there.
        for batch in batches:
            for part in slices(batch, 10_000):
                for here, asks, word, n in zip(*(c.to_pylist() for c in part.columns)):
                    word = word.encode("latin-1")
                    if here != box:
                        yield from found()
                        box, own, trees = here, {}, {}
                    if asks:
                        asked.append((word, n))
                        if len(asked) == 20_000:
                            yield from found()
                    else:
                        own.setdefault(len(word), []).append((word, n))
        yield from found()

    return (words.select("word", "n").mapInArrow(deal, "box int, asks boolean, word string, n long")
            .repartition("box").sortWithinPartitions("box", "asks")
            .mapInArrow(search, "word string, near string, near_n long"))


def variants(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``word, n, n_near, form, form_n, root``: the words of a corpus and the more common spelling of each.

    A word is a run of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z as a-z. To have misspellings to find in any
    corpus, one word in 97 of a document, told by a checksum, loses a letter. Words of at least five letters that occur
    three times or more are kept. Words are near if they differ by one letter inserted, deleted or replaced. A word's ``form``
    is its most common near word (of equals, the first by code points), if that is twice as common at least, and its
    ``root`` is where its chain of forms ends.

    Null texts have no words and a null id is an empty one. Every row counts, repeated ones too.
    """
    words = (word_counts(docs, id_column, text_column).groupBy("word").agg(F.sum("n").alias("n"))
             .where((F.col("n") >= MIN_COUNT) & (F.length("word") >= MIN_LETTERS)))
    words = stored(words, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = _near(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= 2 * F.col("n")
    words = stored(words.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n")), "forms")

    # Each round doubles the steps taken; a chain ends soon, as every form is twice as common as the one before.
    roots = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
    return (words.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def run_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All words of the documents with their more common spellings."""
    return variants(spark.read.parquet(f"{sf_dir}/documents.parquet"))
