"""How the sources of a corpus differ in their words, language by language.

Terms are counted by length: up to eight bytes make one 64-bit number and up to sixteen make two, which are sorted
by radix; longer terms are sorted as bytes, one length at a time. Equal terms then stand together and are counted as runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.tokens import slices

COUNTED_BYTES = 16 << 20  # text counted at once
MIN_DOCS = 10
SCALE_STEPS = 3  # shares are in thousandths of thousandths of thousandths
TOP_TERMS = 10


def _term_bytes() -> np.ndarray:
    """For each byte of UTF-8 text, itself if it belongs to a term, A-Z as a-z, else zero."""
    letters = np.arange(256, dtype=np.uint8)
    letters[:128] = 0
    for a in range(26):
        letters[[65 + a, 97 + a]] = 97 + a
    return letters


TERM_BYTES = _term_bytes()


def radix_order(columns: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by unsigned columns, first column first, sorted by 16 bits at a time."""
    order = np.arange(len(columns[0]))
    for column in reversed(columns):
        for shift in range(0, 8 * column.itemsize, 16):
            digit = (column >> column.dtype.type(shift)).astype(np.uint16)
            if (digit != digit[:1]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def run_counts(group: np.ndarray, doc: np.ndarray, words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct ``group`` and term: a row that has it, its occurrences and its documents (``doc`` ascends)."""
    order = radix_order([group, *words])
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([c[order][1:] != c[order][:-1] for c in (group, *words)])
    new_doc = new.copy()
    new_doc[1:] |= doc[order][1:] != doc[order][:-1]
    first = np.flatnonzero(new)
    return order[first], np.diff(np.append(first, len(order))), np.add.reduceat(new_doc, first, dtype=np.int64)


def count_terms(texts: list[bytes], groups: list[int]):
    """Counts of the terms of ``texts`` for each group: yields group, term, occurrences and documents as arrays."""
    data = TERM_BYTES[np.frombuffer(b"\0".join([b"", *texts, bytes(16)]), np.uint8)]
    borders = np.flatnonzero((data[1:] != 0) != (data[:-1] != 0)) + 1
    start, size = borders[::2], borders[1::2] - borders[::2]
    doc = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start - 1, side="right")
    group, raw = np.array(groups, np.uint32)[doc], data.tobytes()
    word = np.ndarray(len(raw) - 7, ">u8", raw, 0, (1,))

    def packed(rows: np.ndarray, offset: int) -> np.ndarray:  # the next eight bytes of each term, zeros behind its end
        unused = np.clip(8 * (offset + 8 - size[rows]), 0, 56).astype(np.uint64)
        return word[start[rows] + offset].astype(np.uint64) >> unused << unused

    for low, high in ((1, 8), (9, 16)):
        rows = np.flatnonzero((size >= low) & (size <= high))
        if len(rows):
            words = [packed(rows, offset) for offset in range(0, high, 8)]
            found, n, docs = run_counts(group[rows], doc[rows], words)
            terms = np.stack([w[found] for w in words], axis=1).astype(">u8").view(f"S{high}")[:, 0]
            yield group[rows][found], terms.tolist(), n, docs
    long = np.flatnonzero(size > 16)
    for length in np.unique(size[long]).tolist():
        rows = long[size[long] == length]
        terms = np.array([raw[a:a + length] for a in start[rows].tolist()], f"S{length}")
        distinct, number = np.unique(terms, return_inverse=True)
        found, n, docs = run_counts(group[rows], doc[rows], [number.astype(np.uint32)])
        yield group[rows][found], distinct[number[found]].tolist(), n, docs


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs`` for each part of the table; the counts of equal terms are still to be added."""
    def count(batches):
        texts, groups, known, held = [], [], {}, 0

        def counted():
            names = list(known)
            for group, terms, n, in_docs in count_terms(texts, groups):
                yield from pa.table({"lang": [names[g][0] for g in group.tolist()], "source": [names[g][1] for g in group.tolist()],
                                     "term": pa.array(terms, pa.binary()).cast(pa.string()), "n": n, "docs": in_docs}).to_batches(1 << 17)

        for batch in batches:
            for part in slices(batch):
                for lang, source, text in zip(*(c.to_pylist() for c in part.columns)):
                    texts.append(text)
                    groups.append(known.setdefault((lang, source), len(known)))
                    held += len(text)
                    if held >= COUNTED_BYTES:
                        yield from counted()
                        texts, groups, known, held = [], [], {}, 0
        if texts:
            yield from counted()

    return docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        count, "lang string, source string, term string, n long, docs long")


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * count / total)`` in whole numbers, digit group by digit group, so that nothing overflows."""
    whole, rest = 0, count
    for _ in range(SCALE_STEPS):
        whole, rest = whole * 1000 + rest * 1000 // total, rest * 1000 % total
    return 1 + whole


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def audit(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source differs from the others of its language, and by which terms.

    A term is a run of letters: A to Z in either case, and any character beyond ASCII. A language keeps the terms that
    at least ``min_docs`` of its documents have. Its sources, and the language as a whole, give each of these a share of
    their occurrences, smoothed by two. Part ``pair`` has the distance to each other source, summed over all kept terms;
    part ``term`` has the ``top`` terms that the source has more of than its language.

    Null texts, languages and sources are empty ones; rows with equal ids are documents of their own. A source without
    terms is compared like any other.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = (term_counts(docs).repartition("lang", "term")
            .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
            .where(F.col("docs") >= min_docs).select("lang", "term", "counts"))
    kept = stored(kept, "kept-terms")
    sizes = kept.select("lang", "term", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n"))
    # One row per language, with all its sources.
    sources = (docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left")
               .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("n")))).alias("sources"))
               .join(kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").fillna(0, ["terms"]))

    def compare(batches):
        for batch in batches:
            for part in slices(batch, 2000):
                rows = {}
                for row in part.to_pylist():
                    rows.setdefault(row["lang"], []).append(row)
                for lang, of_lang in rows.items():
                    yield from compared(lang, of_lang)

    def compared(lang: str, rows: list[dict]):
        names = [s["source"] for s in rows[0]["sources"]]
        place = {name: i for i, name in enumerate(names)}
        n, smooth = np.zeros((len(rows), len(names)), np.int64), 2 * rows[0]["terms"]
        for i, row in enumerate(rows):
            for c in row["counts"]:
                n[i, place[c["source"]]] = c["n"]
        totals = np.array([s["n"] for s in rows[0]["sources"]], np.int64)
        p, q = share(n + 2, totals + smooth), share(n.sum(axis=1) + 2, totals.sum() + smooth)
        terms = np.array([r["term"].encode() for r in rows], object)
        for i, name in enumerate(names):
            apart = distance(p[:, i:i + 1], p).sum(axis=0)
            more = np.flatnonzero((n[:, i] > 0) & (p[:, i] > q))
            value = distance(p[more, i], q[more])
            best = sorted(zip((-value).tolist(), terms[more]))[:top]
            items = [(o, v, "pair") for o, v in zip(names, apart.tolist()) if o != name] + [(t.decode(), -v, "term") for v, t in best]
            if items:
                item, values, part = zip(*items)
                yield pa.record_batch({"lang": [lang] * len(item), "source": [name] * len(item), "part": part, "item": item,
                                       "value": pa.array(values, pa.int64())})

    found = kept.join(sources, "lang").mapInArrow(compare, "lang string, source string, part string, item string, value long")
    other = F.explode("sources.source")
    pairs = (sources.select("lang", "sources", other.alias("source")).select("lang", "source", other.alias("item"))
             .where("source != item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (found.unionByName(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top)))


def run_source_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit(spark.read.parquet(f"{sf_dir}/documents.parquet"))
