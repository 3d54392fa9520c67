"""Language identification by the nearest centroid.

A text becomes a normalised TF-IDF vector of its letter n-grams. Each language has several centroids, found by
clustering its sample, and the closest centroid by cosine decides. A text too far from all of them is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm.common import fold_of

UNKNOWN = "und"
DIMENSIONS = 4096
MAX_TRAINING_TEXTS = 1_500
CENTROIDS = 4

NOT_LETTERS = {c: " " for c in range(128) if not chr(c).isalpha()}


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the text's byte n-grams (1 to 3 bytes) in hashed dimensions; None if it has no letter."""
    if not text:
        return None
    letters = " ".join(text.lower().translate(NOT_LETTERS).split())
    if not letters or (not letters.isascii() and not any(map(str.isalpha, letters))):
        return None
    octets = np.frombuffer(f" {letters} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    counts = np.zeros(DIMENSIONS, np.int64)
    for part in range(0, len(octets), 1 << 20):
        b = octets[part : part + (1 << 20) + 2]
        pairs = b[:-1] << 8 | b[1:]
        for grams in (b[1:-1], pairs | 1 << 24, (pairs[:-1] << 8 | b[2:]) | 1 << 25):
            counts += np.bincount(grams * np.uint32(2654435761) >> np.uint32(20), minlength=DIMENSIONS)
    return counts


@dataclass
class Centroids:
    languages: list[str]
    owner: np.ndarray
    idf: np.ndarray
    vectors: np.ndarray

    def predict(self, texts: list[str | None], min_similarity: float) -> tuple[list[str], np.ndarray]:
        """Language and cosine (0 to 1) of each text. Texts without letters, or below `min_similarity`, are `und`."""
        counts = [ngram_counts(t) for t in texts]
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        rows = [i for i, c in enumerate(counts) if c is not None]
        if rows and self.languages:
            near = weigh(np.stack([counts[i] for i in rows]), self.idf) @ self.vectors.T
            best = near.argmax(axis=1)
            scores[rows] = np.clip(near[np.arange(len(rows)), best], 0, 1)
            for i, b in zip(rows, best):
                if scores[i] >= min_similarity:
                    names[i] = self.languages[self.owner[b]]
        return names, scores


def weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(counts).astype(np.float32) * idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def cluster(x: np.ndarray, k: int, rounds: int = 20) -> np.ndarray:
    """Spherical k-means; each start is the row farthest from the starts before it."""
    centres = x.mean(axis=0, keepdims=True)
    while len(centres) < min(k, len(x)):
        centres = np.vstack([centres, x[(x @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (x @ centres.T).argmax(axis=1)
        centres = np.stack([x[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def train(docs: DataFrame, max_texts: int = MAX_TRAINING_TEXTS, centroids: int = CENTROIDS) -> Centroids:
    """Learn from `text` and `lang` of about `max_texts` documents, shared equally between the languages.

    A hash of the text picks the sample. Rows with null text or language teach nothing.
    """
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(200).collect()}
    if not sizes:
        return Centroids([], np.zeros(0, int), np.ones(DIMENSIONS, np.float32), np.zeros((0, DIMENSIONS), np.float32))
    steps = 1_000_000
    share = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, max(1, steps * max_texts // (len(sizes) * n)))])
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(steps)) < F.try_element_at(share, F.col("lang")))

    def run(batches):
        for batch in batches:
            found = [(lang, c) for t, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if (c := ngram_counts(t)) is not None]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1].astype("<u4").tobytes() for x in found], pa.binary())], ["lang", "counts"])

    rows = sorted(map(tuple, sample.mapInArrow(run, "lang string, counts binary").collect()))
    languages = sorted({r[0] for r in rows})
    counts = np.array([np.frombuffer(r[1], "<u4") for r in rows]).reshape(-1, DIMENSIONS)
    idf = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    x, labels = weigh(counts, idf), np.array([r[0] for r in rows])
    parts = [cluster(x[labels == lang], centroids) for lang in languages]
    owner = np.repeat(np.arange(len(languages)), [len(p) for p in parts])
    return Centroids(languages, owner, idf, np.concatenate(parts) if parts else np.zeros((0, DIMENSIONS), np.float32))


def identify(docs: DataFrame, model: Centroids, min_similarity: float = 0.1) -> DataFrame:
    """(doc_id, lang_pred, score) of every whole text; see `Centroids.predict` for what is rejected."""

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                names, scores = model.predict(part.column(1).to_pylist(), min_similarity)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned without the held-out quarter. Every text with a letter gets a language."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(docs.where(fold_of("doc_id", 4) != 2))
    return identify(docs, model, min_similarity=0.0).select("doc_id", (fold_of("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
