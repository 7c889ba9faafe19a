"""Quality scores by a generalised additive model with pairwise interactions.

Shallow trees are boosted on one feature after another, so the model is one lookup table per feature
and one per interacting pair, and a score is a sum of table entries.
"""

from __future__ import annotations

import dataclasses
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tokens import slices

TRAINING_ROWS = 20_000
THRESHOLD = 0.3
CLASSES = ("lower", "upper", "digit", "space", "stop", "comma", "symbol", "other")
FEATURES = ("log_bytes", *CLASSES[:-1], "word_length", "distinct_words", "distinct_lines", "words_per_line",
            "bare_symbols", "ends_in_symbol", "longest_word")


def _byte_classes() -> np.ndarray:
    table = np.full(256, CLASSES.index("other"))
    for code in range(128):
        c = chr(code)
        name = ("lower" if c.islower() else "upper" if c.isupper() else "digit" if c.isdigit() else
                "space" if c.isspace() else "stop" if c in ".?!" else "comma" if c in ",;:'-" else "symbol")
        table[code] = CLASSES.index(name)
    return table


BYTE_CLASS = _byte_classes()


def features(text: str | None) -> list[float]:
    """The values of ``FEATURES`` for a whole text; shares are 0 for a text without bytes or words."""
    text = text or ""
    data = np.frombuffer(text.encode(), np.uint8)
    shares = np.bincount(BYTE_CLASS[data], minlength=len(CLASSES)) / max(1, len(data))
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    return [np.log1p(len(data)), *shares[:-1], len(text) / n, len(set(words)) / n, len(set(lines)) / len(lines),
            n / len(lines), sum(len(w) == 1 and not w.isalnum() for w in words) / n,
            sum(not w[-1].isalnum() for w in words) / n, max(map(len, words), default=0)]


def _leaf(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values per bin of a regression tree on binned gradients and curvatures."""
    out = np.full(len(g), _leaf(g.sum(), h.sum()))
    if depth and len(g) > 1:
        a, b = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = a * _leaf(a, b) + (g.sum() - a) * _leaf(g.sum() - a, h.sum() - b)
        cut = int(np.argmax(gain)) + 1
        out[:cut], out[cut:] = _tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)
    return out


def _quarters(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The tree on two binned features that cuts each once: its gain and its values."""
    a, b = (np.pad(m, ((1, 0), (1, 0))).cumsum(0).cumsum(1) for m in (g, h))
    parts = [(m[1:-1, 1:-1], m[1:-1, -1:] - m[1:-1, 1:-1], m[-1:, 1:-1] - m[1:-1, 1:-1],
              m[-1, -1] - m[1:-1, -1:] - m[-1:, 1:-1] + m[1:-1, 1:-1]) for m in (a, b)]
    gain = sum(x * _leaf(x, y) for x, y in zip(*parts))
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    out = np.empty_like(g)
    for (rows, columns), x, y in zip(itertools.product((slice(0, i + 1), slice(i + 1, None)),
                                                       (slice(0, j + 1), slice(j + 1, None))), *parts):
        out[rows, columns] = _leaf(x[i, j], y[i, j])
    return float(gain[i, j]), out


@dataclasses.dataclass
class AdditiveModel:
    """Bin edges, an intercept and the tables of single features and of pairs."""

    edges: list[np.ndarray]
    base: float
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.array([np.searchsorted(e, c, side="right") for e, c in zip(self.edges, rows.T)])

    def raw(self, bins: np.ndarray) -> np.ndarray:
        total = self.base + sum(t[b] for t, b in zip(self.single, bins))
        return total + sum(t[bins[i], bins[j]] for (i, j), t in self.pairs.items())

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for rows of features."""
        return 1 / (1 + np.exp(-self.raw(self.bins(rows))))


def fit(rows: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 120, rate: float = 0.1,
        pairs: int = 6) -> AdditiveModel:
    """Boost all features in turn, then the pairs that explain most of what is left.

    With no rows or one kind of label only, every score is the smoothed share of label 1.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    columns = rows.T if len(rows) else np.zeros((len(FEATURES), 0))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.zeros(0) for c in columns]
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges], {})
    if len(np.unique(labels)) < 2:
        return model
    at = model.bins(rows)
    raw = model.raw(at)

    def slopes():
        p = 1 / (1 + np.exp(-raw))
        return labels - p, p * (1 - p)

    def grids(i: int, j: int):
        shape = len(model.single[i]), len(model.single[j])
        place = at[i] * shape[1] + at[j]
        return (np.bincount(place, w, shape[0] * shape[1]).reshape(shape) for w in slopes())

    for _ in range(rounds):
        for i, table in enumerate(model.single):
            step = rate * _tree(*(np.bincount(at[i], w, len(table)) for w in slopes()))
            table += step
            raw += step[at[i]]
    wide = [i for i, t in enumerate(model.single) if len(t) > 1]
    gains = {(i, j): _quarters(*grids(i, j))[0] for i, j in itertools.combinations(wide, 2)}
    for i, j in sorted(gains, key=gains.get, reverse=True)[:pairs]:
        model.pairs[i, j] = np.zeros((len(model.single[i]), len(model.single[j])))
    for _ in range(rounds // 2):
        for (i, j), table in model.pairs.items():
            step = rate * _quarters(*grids(i, j))[1]
            table += step
            raw += step[at[i], at[j]]
    return model


def held_out(doc_id="doc_id"):
    """Whether a document's label is kept for testing: every fifth, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit the model to at most ``training_rows`` labelled documents, chosen by a hash of their ids."""
    chosen = (labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out())
              .groupBy(F.col("doc_id").alias("_labelled")).agg(F.max("quality").alias("_quality"))
              .orderBy(F.xxhash64("_labelled"), "_labelled").limit(training_rows))

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                rows = [features(t) for t in part.column(0).to_pylist()]
                yield pa.record_batch([pa.array(rows, pa.list_(pa.float64())), part.column(1)], ["features", "quality"])

    # The sample is bounded, so it may go to every task.
    found = (docs.join(F.broadcast(chosen), docs.doc_id == chosen._labelled)
             .select("text", F.col("_quality").cast("double")).mapInArrow(run, "features array<double>, quality double")
             .limit(2 * training_rows).toPandas())
    rows = np.array(found["features"].tolist(), float).reshape(-1, len(FEATURES))
    return fit(rows, found["quality"].to_numpy(float))


def scored(docs: DataFrame, model: AdditiveModel, columns: list[str]) -> DataFrame:
    """The given columns of ``docs`` and ``_score``, the probability that a text is of good quality."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, 2000):
                rows = np.array([features(t) for t in part.column(text).to_pylist()])
                yield pa.record_batch([*part.columns[:len(columns)], pa.array(model.score(rows))], [*columns, "_score"])

    read = columns if "text" in columns else [*columns, "text"]
    text = read.index("text")
    return docs.select(*read).mapInArrow(run, docs.select(*columns).withColumn("_score", F.lit(0.0)).schema)


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``; all columns are kept. A null text scores as an empty one."""
    return (scored(docs, train(docs, labels), docs.columns).filter(F.col("_score") >= threshold).select(docs.columns))


def run_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learnt from four fifths of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored(docs, model, ["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), F.col("_score").alias("score"),
        (F.col("_score") >= THRESHOLD).cast("int").alias("predicted"))
