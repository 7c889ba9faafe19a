"""Packing of documents into fixed-length sequences by order-preserving dynamic programming."""

from __future__ import annotations

import os
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tokens import encoder, slices

WINDOW = 2048
STREAM_IDS = 1 << 20
DOCUMENT, SENTENCE, WORD = 0, 2, 8  # penalty of a cut, in ids of padding
SPACING = 24
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, `offset` long, ids binary")


def candidates(ids: np.ndarray, ends: np.ndarray, ends_sentence: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a stream may be cut, in order, with their penalties.

    These are the ends of documents and sentences. Only a sentence that is longer than a window can be cut inside.
    """
    penalty = np.full(len(ids) + 1, -1, np.int64)
    sentence = np.flatnonzero(ends_sentence[np.minimum(ids, len(ends_sentence) - 1)]) + 1
    penalty[sentence] = SENTENCE
    penalty[0] = DOCUMENT
    penalty[ends] = DOCUMENT
    known = np.flatnonzero(penalty >= 0)
    size, spacing = np.diff(known), min(SPACING, window)
    extra = np.where(size > window, (size - 1) // spacing, 0)
    steps = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    penalty[np.repeat(known[:-1], extra) + spacing * steps] = WORD
    places = np.flatnonzero(penalty >= 0)
    return places, penalty[places]


def cuts(places: list[int], penalties: list[int], window: int = WINDOW) -> list[int]:
    """The cuts, first and last place included, that minimise padding plus penalties.

    A window holds at most ``window`` ids and is padded to that length, unless it ends with a
    document and its length is a power of two. Starts stay in a queue in ascending order of the
    cost they lead to, so each place enters and leaves once.
    """
    n = len(places)
    cost, before = [0] * n, [0] * n
    index = {p: i for i, p in enumerate(places)}
    powers = [1 << i for i in range((window - 1).bit_length()) if 1 << i < window]
    queue = deque([(places[0], 0, 0)])  # cost + place, index, place
    for j in range(1, n):
        here, penalty = places[j], penalties[j]
        while queue[0][2] < here - window:
            queue.popleft()
        least, i, _ = queue[0]
        least += window - here
        if penalty == DOCUMENT:
            for size in powers:
                k = index.get(here - size)
                if k is not None and cost[k] < least:
                    least, i = cost[k], k
        least += penalty + 1  # of equal plans, the one with fewer windows
        cost[j], before[j] = least, i
        value = least + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j, here))
    chosen = [n - 1]
    while chosen[-1]:
        chosen.append(before[chosen[-1]])
    return [places[i] for i in reversed(chosen)]


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW, id_column: str = "doc_id",
         text_column: str = "text") -> DataFrame:
    """Pack whole documents, each followed by ``end_id``, into sequences of at most ``window`` ids.

    Documents keep the order in which they are stored. Each task plans its windows over streams of
    about a million ids that end with a document, so no row moves between tasks and memory stays
    bounded. Returns one row per piece of a document: where it starts in the document (``start``),
    its ``length``, the document's ids in all (``doc_tokens``), its sequence and its ``offset``
    there, and the ``ids`` as little-endian unsigned 32-bit integers.

    A null or empty text is its end id alone. Rows with equal or null document ids are packed as
    documents of their own.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        with encoder(tokenizer) as words:
            yield from planned(batches, words)

    def planned(batches, words):
        ends_sentence = words.ends_sentence()
        sequence = TaskContext.get().partitionId() << 36

        def packed(doc_ids: list, texts: list[bytes], sequence: int):
            lengths = np.array([len(t) // 4 for t in texts])
            data, ends = b"".join(texts), np.cumsum(lengths)
            ids = np.frombuffer(data, "<u4")
            places, penalties = candidates(ids, ends, ends_sentence, window)
            borders = np.array(cuts(places.tolist(), penalties.tolist(), window))
            starts = np.union1d(borders[:-1], ends - lengths)
            stops = np.append(starts[1:], ends[-1])
            doc = np.searchsorted(ends, starts, side="right")
            row = np.searchsorted(borders, starts, side="right") - 1
            columns = [pa.array([doc_ids[d] for d in doc], pa.int64()), pa.array(starts - (ends - lengths)[doc]),
                       pa.array(stops - starts), pa.array(lengths[doc]), pa.array(sequence + row),
                       pa.array(starts - borders[row]),
                       pa.array([data[4 * a:4 * b] for a, b in zip(starts, stops)], pa.binary())]
            return (pa.record_batch(columns, ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]),
                    len(borders) - 1)

        doc_ids, texts, held = [], [], 0
        for batch in batches:
            for part in slices(batch):
                doc_ids += part.column(0).to_pylist()
                new = [t + end for t in words.encode(part.column(1).to_pylist())]
                texts += new
                held += sum(map(len, new)) // 4
                if held >= STREAM_IDS:
                    rows, used = packed(doc_ids, texts, sequence)
                    yield rows
                    doc_ids, texts, held, sequence = [], [], 0, sequence + used
        if doc_ids:
            yield packed(doc_ids, texts, sequence)[0]

    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(run, PIECES)


def run_packing(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces of sequences of at most 2048 ids, with a checksum of each piece."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{folder}/byte_bpe_50k.json", 1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
