"""Quality classifier: gradient-boosted trees over statistics of a whole text.

Trees are grown on histograms of binned features and kept as complete binary trees in flat arrays, so
that a batch of documents walks all trees with a few numpy steps.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm.common import fold_of

MAX_TRAINING_ROWS = 20_000
ACCEPT_SCORE = 0.3

UPPER, LOWER, DIGIT, SPACE, STOP, SYMBOL, OTHER = range(7)


def _byte_classes() -> np.ndarray:
    classes = np.full(256, SYMBOL, np.uint8)
    for chars, kind in ((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", UPPER), (b"abcdefghijklmnopqrstuvwxyz", LOWER), (b"0123456789", DIGIT),
                        (b" \t\r\n\v\f", SPACE), (b".,;:'\"()-?", STOP), (bytes(range(128, 256)), OTHER)):
        classes[np.frombuffer(chars, np.uint8)] = kind
    return classes


CLASS_OF_BYTE = _byte_classes()
STATISTICS = ("log_bytes", "log_words", "word_bytes", "long_words", "distinct_words", "top_word", "repeated_next", "upper", "digit", "space",
              "stop", "symbol", "other", "top_symbol", "log_lines", "line_bytes", "distinct_lines", "ended_lines", "sentence_words")


def statistics(text: bytes | None) -> list[float]:
    """The values named in STATISTICS for one text; zeros for a null or empty one."""
    if not text:
        return [0.0] * len(STATISTICS)
    size, words = len(text), text.split()
    by_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    share = np.bincount(CLASS_OF_BYTE, weights=by_byte, minlength=7) / size
    n = max(len(words), 1)
    counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    stops = int(by_byte[list(b".!?")].sum())
    return [
        np.log1p(size), np.log1p(len(words)), lengths.sum() / n, (lengths > 15).sum() / n, len(counts) / n ** 0.8,
        max(counts.values(), default=0) / n, sum(map(bytes.__eq__, words, words[1:])) / n,
        share[UPPER], share[DIGIT], share[SPACE], share[STOP], share[SYMBOL], share[OTHER],
        by_byte[CLASS_OF_BYTE == SYMBOL].max() / size, np.log1p(len(lines)), np.log1p(size / max(len(lines), 1)),
        len(set(lines)) / max(len(lines), 1), sum(line.rstrip().endswith((b".", b"!", b"?")) for line in lines) / max(len(lines), 1),
        np.log1p(len(words) / (stops + 1)),
    ]


@dataclass
class Trees:
    """Complete binary trees: feature and threshold of each inner node, value of each leaf, in level order."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        inner = self.feature.shape[1]
        total, rows = np.full(len(x), self.base), np.arange(len(x))[:, None]
        tree, at = np.arange(len(self.feature))[None, :], np.zeros((len(x), len(self.feature)), np.int64)
        for _ in range(int(np.log2(inner + 1))):
            at = 2 * at + 1 + (x[rows, self.feature[tree, at]] > self.threshold[tree, at])
        total += self.value[tree, at - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def grow(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.2, damping: float = 5.0) -> Trees:
    """Boost `trees` trees on the logistic loss. With no rows or one label only, the score is a constant."""
    inner = 2**depth - 1
    prior = (y.sum() + 0.5) / (len(y) + 1)
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), float(np.log(prior / (1 - prior))))
    if len(np.unique(y)) < 2:
        return model
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)], axis=1)
    total = np.full(len(y), model.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            choice = np.full((width, 2), -1)
            for f, cut in enumerate(cuts):
                key = (node - first) * bins + binned[:, f]
                g = np.bincount(key, slope, width * bins).reshape(width, bins).cumsum(axis=1)
                h = np.bincount(key, curve, width * bins).reshape(width, bins).cumsum(axis=1)
                gain = g**2 / (h + damping) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + damping) - g[:, -1:] ** 2 / (h[:, -1:] + damping)
                gain = gain[:, : len(cut)]
                if gain.shape[1]:
                    at = gain.argmax(axis=1)
                    better = gain[np.arange(width), at] > best
                    best[better] = gain[np.arange(width), at][better]
                    choice[better] = np.stack([np.full(width, f), at], axis=1)[better]
            split = choice[:, 0] >= 0
            model.feature[t, first : first + width][split] = choice[split, 0]
            model.threshold[t, first : first + width][split] = [cuts[f][b] for f, b in choice[split]]
            node = 2 * node + 1 + (x[np.arange(len(y)), model.feature[t, node]] > model.threshold[t, node])
        leaf = node - inner
        model.value[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + damping)
        total += model.value[t, leaf]
    return model


def _measure(rows: DataFrame, schema: str, finish) -> DataFrame:
    """Run `finish(batch, statistics)` over Arrow batches whose last column is the text."""

    def run(batches):
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            yield finish(batch, np.array([statistics(t) for t in texts.to_pylist()], np.float64).reshape(len(texts), len(STATISTICS)))

    return rows.mapInArrow(run, schema)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Trees:
    """Fit on at most `max_rows` labelled documents, chosen by a hash of their id.

    Rows with a null label or id are passed over. Only ids, labels and statistics reach the driver.
    """
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(sample), "doc_id").select("doc_id", F.col("quality").cast("double").alias("y"), "text")

    def finish(batch, x):
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(list(x), pa.list_(pa.float64()))], ["doc_id", "y", "x"])

    found = sorted(_measure(rows, "doc_id long, y double, x array<double>", finish).collect())
    return grow(np.array([r.x for r in found]).reshape(-1, len(STATISTICS)), np.array([r.y for r in found]))


def score(docs: DataFrame, model: Trees) -> DataFrame:
    """(doc_id, score): how likely each whole text has label 1. Null and empty texts are scored as empty."""

    def finish(batch, x):
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], ["doc_id", "score"])

    return _measure(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")), "doc_id long, score double", finish)


def keep_accepted(docs: DataFrame, model: Trees, accept: float = ACCEPT_SCORE) -> DataFrame:
    """The documents that score `accept` or more, with all their columns."""

    @F.pandas_udf("double")
    def rate(text: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t) for t in text], np.float64).reshape(len(text), len(STATISTICS))))

    return docs.where(rate(F.col("text").cast("binary")) >= accept)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, by a model that has not seen the labels of the held-out fifth."""
    docs, labels = spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = train(docs, labels.where(fold_of("doc_id", 5) != 0))
    return score(docs, model).select(
        "doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= ACCEPT_SCORE).cast("int").alias("predicted"))
