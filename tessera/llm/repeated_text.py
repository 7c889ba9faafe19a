"""Text that occurs in an earlier document already, found by prefix-free parsing.

The hash of a moving window picks triggers, which cut all documents into phrases. Every string of
``span`` bytes has a trigger, the window with the smallest hash in it, so equal strings lie at the same
place of phrases with the same trigger. Phrases overlap by ``span - 1`` bytes, so one phrase decides the
order of each string. The parse, sorted by phrase, tells which document holds a phrase first. Only where one
trigger has several phrases can unlike phrases share a string: these form a dictionary, whose suffix array,
with the first document of each phrase, gives the corpus order in which equal strings are neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.tokens import slices

SPAN = 50
HASHED_BYTES = 1 << 18  # hashed at once, so that all numbers about them stay in the processor's cache
PARSED_BYTES = 48 << 20  # parsed at once; each such part of the corpus sends a phrase at most once
SORTED_BYTES = 2 << 20  # dictionary text sorted at once
LONGEST = 32  # starts in a phrase
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
NO_ID = -(1 << 63)
LOW = np.uint64(0xFFFFFFFF)
TRIGGER_BITS = np.uint64(0xFFFFFFFFFFFF0000)  # zeros beside zeros take no room in a shuffle


def _words(data: bytes, kind: str = "<u8") -> np.ndarray:
    """The eight bytes from each place of ``data`` on, as one number."""
    return np.ndarray(max(len(data) - 7, 0), kind, data, 0, (1,)).astype(np.uint64)


def _mixed(parts, seed: int = 0) -> np.ndarray:
    """One hash of several arrays of numbers."""
    out = np.uint64(seed)
    for i, part in enumerate(parts):
        out = (part ^ out) * MIX[i % 3]
        out ^= out >> np.uint64(29)
    out *= MIX[1]
    out ^= out >> np.uint64(32)
    return out


def _least(hashes: np.ndarray, reach: int) -> np.ndarray:
    """The smallest of the ``reach`` hashes from each place on."""
    width = 1
    while width < reach:
        step = min(width, reach - width)
        hashes = np.minimum(hashes[:-step], hashes[step:]) if len(hashes) > step else hashes[:0]
        width += step
    return hashes


def _windows(words: np.ndarray, size: int, width: int, seed: int) -> np.ndarray:
    """The hash of the window of ``width`` bytes at each place.

    Windows whose smallest four bytes, by hash, stand in the middle come first, then those that have them at an end.
    Such windows lie evenly apart, so that the smallest hash changes more rarely and phrases are longer.
    """
    fours = (words[:size + width - 4].astype(np.uint32) ^ np.uint32(seed)) * np.uint32(0x9E3779B1)
    fours ^= fours >> np.uint32(15)
    least, last = _least(fours, width - 3), width - 4
    middle = least == fours[last // 2:last // 2 + size]
    end = (least == fours[:size]) | (least == fours[last:])
    eights = _mixed([words[:size + width - 8]], seed)
    out = eights[:size].copy()
    for i in range(8, width, 8):
        out *= MIX[0]
        out += eights[i:i + size]
    out >>= np.uint64(2)
    out |= np.array([2 << 62 & (1 << 64) - 1, 1 << 62, 0, 0], np.uint64)[end + 2 * middle.view(np.uint8)]
    return out


def phrases(texts: list[bytes], span: int, share: float = 0.5, seed: int = 0) -> tuple[np.ndarray, ...]:
    """Phrases of the texts: text, first start, number of starts, hash of the trigger, hash of the phrase.

    A start is a place where a string of ``span`` bytes begins; each belongs to one phrase. A trigger takes up to
    ``share`` of the string, in steps of eight bytes.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    words = _words(b"".join(texts) + bytes(span + 8))
    size, trigger = int(ends[-1]), max(8, int(span * share) // 8 * 8)
    reach = span - trigger + 1
    least = _least(_windows(words, size, trigger, seed), reach)  # of all windows within a string
    border = np.zeros(size + 1, bool)
    border[1:len(least)] = least[1:] != least[:-1]
    border[ends - sizes] = border[np.maximum(ends - span + 1, ends - sizes)] = border[size] = True
    borders = np.flatnonzero(border)
    text = np.searchsorted(ends, borders, side="right")
    first, stop, text = borders[:-1], borders[1:], text[:-1]
    whole = first + span <= ends[np.minimum(text, len(ends) - 1)]
    first, stop, text = first[whole], stop[whole], text[whole]
    parts = -(-(stop - first) // min(reach, LONGEST))  # more than one in text that repeats itself
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    stop, text = np.repeat(stop, parts), np.repeat(text, parts)
    first = np.repeat(first, parts) + nth * min(reach, LONGEST)
    n = np.minimum(stop - first, min(reach, LONGEST))
    at = [*range(0, span - 7, 8), span - 8]
    phrase = _mixed([words[p + i] for p in (first, first + n - 1) for i in at] + [n.astype(np.uint64)], seed)
    return text, first - (ends - sizes)[text], n, least[first] & TRIGGER_BITS, phrase


def runs(row: np.ndarray, start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join spans (``row, start, n``, in order) that go on without a gap: the index of each first one and the length in all."""
    goes_on = (row[1:] == row[:-1]) & (start[1:] == start[:-1] + n[:-1])
    first = np.flatnonzero(np.concatenate([np.ones(min(len(row), 1), bool), ~goes_on]))
    return first, np.add.reduceat(n, first) if len(first) else n


def repeated(data: bytes, starts: np.ndarray, group: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``starts`` have a string of ``span`` bytes that another start of their group has, and the string's rank.

    The suffixes of ``data`` at the starts are sorted by group, then by a few bytes after the other. A suffix that is
    alone with its first bytes is in its final place and takes no part in later sorts. Groups are numbers below that of starts.
    """
    words = np.ndarray(len(data) + 1, ">u8", data + bytes(8), 0, (1,))
    left, rank, at = np.arange(len(starts)), group.astype(np.uint64), 0
    while at < span:
        n = min(8 - (len(starts).bit_length() + 7) // 8, span - at)  # bytes that fit into one number beside the rank
        key = rank << np.uint64(8 * n) | words[starts[left] + at].astype(np.uint64) >> np.uint64(64 - 8 * n)
        order = np.argsort(key)
        same = np.zeros(len(key) + 1, bool)
        same[1:-1] = key[order[1:]] == key[order[:-1]]
        again = same[1:] | same[:-1]
        left, rank, at = left[order[again]], np.cumsum(~same[:-1])[again].astype(np.uint64) - np.uint64(1), at + n
    return left, rank


def _copies(group: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which rows have a smaller ``doc`` in their group, found by sorting by group and ``doc``."""
    order = np.lexsort((doc, group))
    new = np.ones(len(order), bool)
    new[1:] = group[order][1:] != group[order][:-1]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))] if len(order) else order
    later = np.zeros(len(order), bool)
    later[order] = doc[order] > doc[first]
    return later


def _parse(docs: DataFrame, span: int) -> DataFrame:
    """``trigger, phrase, doc, place, n`` of all phrases; ``place`` is the first start and the text's hash.

    Each part of the corpus sends a phrase only for the first document that has it there. The others are known
    to be copies: they are joined to longer spans and have no phrase.
    """
    def sent(held: list[tuple]):
        trigger, phrase, doc, place, n = (np.concatenate(c) for c in zip(*held))
        order = np.argsort(phrase)
        same = np.zeros(len(order) + 1, bool)
        same[1:-1] = phrase[order[1:]] == phrase[order[:-1]]
        again = order[same[1:] | same[:-1]]
        by_phrase, by_trigger = (np.unique(c[again], return_inverse=True)[1] for c in (phrase, trigger))
        copy = np.zeros(len(doc), bool)
        copy[again] = _copies(by_phrase * len(doc) + by_trigger, doc[again])
        known = np.flatnonzero(copy)
        first, length = runs(_mixed([doc[known].view(np.uint64), place[known].view(np.uint64) & LOW]), place[known] >> 32, n[known])
        known = known[first]
        spread = _mixed([doc[known].view(np.uint64), place[known].view(np.uint64)])  # over all tasks
        yield from pa.table({
            "trigger": np.concatenate([spread, trigger[~copy]]).view(np.int64),
            "phrase": pa.array(np.concatenate([spread, phrase[~copy]]).view(np.int64),
                               mask=np.arange(len(known) + (~copy).sum()) < len(known)),
            "doc": np.concatenate([doc[known], doc[~copy]]), "place": np.concatenate([place[known], place[~copy]]),
            "n": np.concatenate([length, n[~copy]]).astype(np.int32)}).to_batches(1 << 18)

    def parse(batches):
        held, texts, rows, size, total = [], [], [], 0, 0

        def cut():
            text, start, n, trigger, phrase = phrases(texts, span)
            doc, tie = np.array(rows, np.int64).T
            held.append((trigger, phrase, doc[text], start << 32 | tie[text], n))
            texts.clear()
            rows.clear()

        for batch in batches:
            for part in slices(batch):
                for doc, tie, text in zip(*(c.to_pylist() for c in part.columns)):
                    texts.append(text)
                    rows.append((doc, tie))
                    size += len(text)
                    if size >= HASHED_BYTES:
                        cut()
                        total, size = total + size, 0
                    if total >= PARSED_BYTES:
                        yield from sent(held)
                        held, total = [], 0
        if texts:
            cut()
        if held:
            yield from sent(held)

    return docs.mapInArrow(parse, "trigger long, phrase long, doc long, place long, n int")


def _packed(texts: DataFrame) -> DataFrame:
    """The same rows with each text compressed, for a shuffle of all texts."""
    def pack(batches):
        packer = zstandard.ZstdCompressor()
        for batch in batches:
            for part in slices(batch):
                yield pa.record_batch([part.column(0), part.column(1), pa.array(
                    [packer.compress(t) for t in part.column(2).to_pylist()], pa.binary())], ["doc", "tie", "text"])

    # Columns that cannot be null need no filter before a join, which would keep joins from sharing the shuffle.
    return texts.mapInArrow(pack, "doc long not null, tie long not null, text binary not null")


def _grouped(spans: DataFrame, *more: str) -> DataFrame:
    """One row per document with all its spans: ``start``, ``n`` and the columns ``more``."""
    return spans.groupBy("doc", F.expr("place & 4294967295").alias("tie")).agg(
        F.collect_list(F.struct(F.shiftright("place", 32).alias("start"), "n", *more)).alias("spans"))


def _dictionary(docs: DataFrame, span: int) -> DataFrame:
    """The text of the given spans of packed texts, cut again by longer triggers, so that a very common one is split."""
    def cut(batches):
        packer = zstandard.ZstdDecompressor()
        for batch in batches:
            for part in slices(batch, 100):
                texts, rows = [], []
                for doc, tie, packed, spans in zip(*(c.to_pylist() for c in part.columns)):
                    text = packer.decompress(packed)
                    for s in spans:
                        texts.append(text[s["start"]:s["start"] + s["n"] + span - 1])
                        rows.append((doc, s["start"] << 32 | tie, s["trigger"]))
                text, start, n, other, _ = phrases(texts, span, 2 / 3, seed=1)
                doc, place, trigger = np.array(rows, np.int64).T
                yield pa.record_batch({
                    "trigger": _mixed([trigger[text].view(np.uint64), other]).view(np.int64), "doc": doc[text],
                    "place": place[text] + (start << 32),
                    "text": pa.array([texts[t][a:a + m + span - 1] for t, a, m in zip(text, start, n)], pa.binary())})

    return docs.mapInArrow(cut, "trigger long, doc long, place long, text binary")


def _shared(dictionary: DataFrame, span: int) -> DataFrame:
    """``doc, place, n``: the spans of starts whose string an earlier document has under the same trigger."""
    def shared(batches: list[pa.RecordBatch]):
        trigger, doc, place = (np.concatenate([b.column(i).to_numpy() for b in batches]) for i in range(3))
        text = pa.concat_arrays([b.column(3) for b in batches]).cast(pa.large_binary())
        begin = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
        new = np.concatenate([[True], trigger[1:] != trigger[:-1], [True]])
        rows = np.flatnonzero(~(new[1:] & new[:-1]))  # a phrase alone with its trigger shares nothing
        n = begin[rows + 1] - begin[rows] - span + 1
        row = np.repeat(rows, n)
        within = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        again, rank = repeated(text.buffers()[2].to_pybytes(), begin[row] + within, np.repeat(np.cumsum(new[rows]) - 1, n), span)
        later = np.sort(again[_copies(rank, doc[row[again]])])
        first, n = runs(row[later], within[later], np.ones(len(later), np.int64))
        row, within = row[later[first]], within[later[first]]
        return pa.record_batch({"doc": doc[row], "place": place[row] + (within << 32), "n": n.astype(np.int32)})

    def each(batches):
        held, size = [], 0
        for batch in batches:
            trigger = batch.column(0).to_numpy()
            last = int(np.searchsorted(trigger, trigger[-1:]).sum())  # the last trigger may go on in the next batch
            if size >= SORTED_BYTES and len(trigger) and (last or trigger[0] != held[-1].column(0)[-1].as_py()):
                yield shared([*held, batch.slice(0, last)])
                held, size, batch = [], 0, batch.slice(last)
            if batch.num_rows:
                held.append(batch)
                size += batch.nbytes
        if held:
            yield shared(held)

    return (dictionary.repartition("trigger").sortWithinPartitions("trigger")
            .mapInArrow(each, "doc long, place long, n int"))


def without_repeats(docs: DataFrame, span: int = SPAN, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, removed, kept``: each document without the text that an earlier one has.

    A byte of the UTF-8 text is removed if a string of ``span`` bytes that covers it also starts in a document with
    a smaller id, whatever is removed from that one. ``removed`` lists the runs (``start``, ``stop``, in bytes) and
    ``kept`` is what is left, which may begin or end within a character. Phrases are told apart by 112 bits of hash.

    A null text is empty, and a null id is smaller than any other. Rows with equal ids are documents of their own
    that are not searched for each other's text.
    """
    if span < 8:
        raise ValueError("a repeated string has at least eight bytes")
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc"),
                        F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text"))
    # Rows with one id are told apart by the checksum of their text. Most ids stand once and need none.
    again = stored(texts.groupBy("doc").count().where("count > 1").select("doc", F.lit(True).alias("again")), "repeated-ids")
    texts = texts.join(again, "doc", "left").select("doc", F.when(F.col("again"), F.crc32("text")).otherwise(0).alias("tie"), "text")

    by_trigger = Window.partitionBy("trigger")
    parse = (_parse(texts.where(F.length("text") >= span), span).repartition("trigger").sortWithinPartitions("trigger", "phrase")
             .withColumn("first", F.min("doc").over(Window.partitionBy("trigger", "phrase")))
             .withColumn("others", F.min("phrase").over(by_trigger) != F.max("phrase").over(by_trigger))
             .withColumn("copy", F.col("phrase").isNull() | (F.col("doc") > F.col("first"))))
    spans = stored(parse.where("copy or others").select(
        "doc", "place", "n", F.when(~F.col("copy"), F.col("trigger")).alias("trigger")), "repeated-phrases")
    # Both joins move the same columns of all texts, so that Spark shuffles them once.
    packed = _packed(texts)
    unsure = packed.join(_grouped(spans.where("trigger is not null"), "trigger"), ["doc", "tie"])
    found = spans.where("trigger is null").drop("trigger").unionByName(_shared(_dictionary(unsure, span), span))

    def cut(batches):
        packer = zstandard.ZstdDecompressor()
        for batch in batches:
            for part in slices(batch):
                removed, kept = [], []
                for packed, spans in zip(*(c.to_pylist() for c in part.columns[1:])):
                    text, out, pieces, at = packer.decompress(packed), [], [], 0
                    for start, n in sorted((s["start"], s["n"]) for s in spans or []):
                        stop = start + n + span - 1
                        if out and start <= out[-1]["stop"]:
                            out[-1]["stop"] = max(stop, out[-1]["stop"])
                        else:
                            out.append({"start": start, "stop": stop})
                    for s in out:
                        pieces.append(text[at:s["start"]])
                        at = s["stop"]
                    removed.append(out)
                    kept.append(b"".join([*pieces, text[at:]]))
                yield pa.record_batch([part.column(0), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                                       pa.array(kept, pa.binary())], ["doc_id", "removed", "kept"])

    return (packed.join(_grouped(found), ["doc", "tie"], "left").select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "text", "spans")
            .mapInArrow(cut, "doc_id long, removed array<struct<start: long, stop: long>>, kept binary"))


def run_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document an earlier one has in strings of 50 bytes, and a checksum of the rest."""
    cut = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s.stop - s.start)
    return cut.select("doc_id", (F.length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
