"""Benchmark decontamination: training documents that hold a test item, also an edited one.

All word n-grams of the items are seeds. Where a document has a seed and enough of the item's words around it, these
are aligned with the whole item by Smith-Waterman, and the share of the item's words that match decides. Items are
taken in blocks of bounded size, each of which passes over all documents once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Of words of which at most a fifth are changed, some three in a row are left.
SEED_WORDS = 3
MIN_SIMILARITY = 0.8
#: Shorter items are common phrases; finding one is no sign of a leak.
MIN_ITEM_WORDS = 8
BLOCK_WORDS = 1_000_000
TABLE_BITS = 22

LOWER_WORDS_ONLY = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
SCORE = 1 << 20


def words_of(text: bytes | None) -> np.ndarray:
    """A hash for each word, in order. Case of A-Z and ASCII punctuation do not count."""
    words = (text or b"").translate(LOWER_WORDS_ONLY).split()
    return np.fromiter(map(crc32, words), np.uint64, len(words))


def grams_of(words: np.ndarray) -> np.ndarray:
    """A hash for each run of SEED_WORDS words."""
    n = max(len(words) - SEED_WORDS + 1, 0)
    grams = np.zeros(n, np.uint64)
    for k in range(SEED_WORDS):
        grams = (grams ^ words[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    return grams


def matched_words(a: np.ndarray, b: np.ndarray) -> int:
    """Words that match in the best alignment of all of `a` with a part of `b`: a match scores 1, a change, a gap or an insertion -1.

    Cells hold score * SCORE + matches, so that the best score brings its matches along.
    """
    column = np.arange(len(b) + 1) * SCORE
    row = np.zeros(len(b) + 1, np.int64)
    for word in a:
        step = np.where(b == word, SCORE + 1, -SCORE)
        new = row - SCORE
        new[1:] = np.maximum(new[1:], row[:-1] + step)
        row = np.maximum.accumulate(new + column) - column  # gaps along the row
    return int(row.max()) % SCORE


class Items:
    """One block of test items with an index of their n-grams."""

    def __init__(self, rows: list[tuple[int, bytes]]):
        rows = [(i, w) for i, t in rows if len(w := words_of(t)) >= MIN_ITEM_WORDS]
        self.ids, self.words = [r[0] for r in rows], [r[1] for r in rows]
        grams = [grams_of(w) for w in self.words]
        gram = np.concatenate(grams or [np.zeros(0, np.uint64)])
        place = np.array([(i, k) for i, g in enumerate(grams) for k in range(len(g))], np.int64).reshape(-1, 2)
        order = np.argsort(gram, kind="stable")
        self.seed, self.place = gram[order], place[order]
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[self.seed >> np.uint64(64 - TABLE_BITS)] = True
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.known, self.codes = np.unique(np.concatenate(self.words or [np.zeros(0, np.uint64)]), return_inverse=True)

    def found_seeds(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in the document that hold a seed, and the seed's first row in the index."""
        at = np.flatnonzero(self.table[grams >> np.uint64(64 - TABLE_BITS)])
        if not len(at) or not len(self.seed):
            return at[:0], at[:0]
        row = np.minimum(np.searchsorted(self.seed, grams[at]), len(self.seed) - 1)
        same = self.seed[row] == grams[at]
        return at[same], row[same]

    def words_present(self, items: np.ndarray, words: np.ndarray) -> np.ndarray:
        """How many words of each of the items occur anywhere in the document."""
        code = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        present = np.zeros(len(self.known), bool)
        present[code[self.known[code] == words]] = True
        size = self.sizes[items]
        first = np.cumsum(size) - size
        at = np.repeat((np.cumsum(self.sizes) - self.sizes)[items] - first, size) + np.arange(size.sum())
        return np.add.reduceat(present[self.codes[at]].astype(np.int64), first)

    def matches(self, text: bytes | None, min_similarity: float) -> Iterator[tuple[int, float]]:
        """(item id, similarity) of each item that the text holds. Similarity: the share of the item's words that match."""
        words = words_of(text)
        grams = grams_of(words)
        at, row = self.found_seeds(grams)
        if not len(at):
            return
        times = np.searchsorted(self.seed, grams[at], side="right") - row
        places = self.place[np.repeat(row - np.cumsum(times) + times, times) + np.arange(times.sum())]
        items, starts = places[:, 0], np.repeat(at, times) - places[:, 1]
        order = np.lexsort((starts, items))
        items, starts = items[order], starts[order]
        first = np.flatnonzero(np.diff(items, prepend=-1))
        end, needed = np.append(first[1:], len(items)), np.ceil(min_similarity * self.sizes[items[first]] - 1e-9).astype(int)
        for k in np.flatnonzero(self.words_present(items[first], words) >= needed).tolist():
            item, where, least = int(items[first[k]]), starts[first[k] : end[k]], int(needed[k])
            own = self.words[item]
            slack, best, reach = len(own) // 4 + 1, 0, -len(words) - len(own)
            for start in where.tolist():
                if start <= reach:
                    continue
                reach = start + slack
                part = words[max(start - slack, 0) : reach + len(own) + slack]
                if np.isin(own, part).sum() >= least:
                    best = max(best, matched_words(own, part))
            if best >= least:
                yield self.ids[item], best / len(own)


def item_blocks(items: DataFrame) -> Iterator[Items]:
    """The items in blocks of about BLOCK_WORDS words."""
    items = items.where("text IS NOT NULL AND item_id IS NOT NULL").select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / (6 * BLOCK_WORDS)))
    for b in range(blocks):
        yield Items(sorted(map(tuple, items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).distinct().collect())))


def find_leaks(docs: DataFrame, items: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(doc_id, item_id, similarity) for each document and each item that it holds.

    Null texts hold nothing. Items that are null or shorter than MIN_ITEM_WORDS are not searched for. An item id with
    several texts is found if any of them is.
    """

    def search(block: Items):
        def run(batches):
            for batch in batches:
                found = [(i, *m) for i, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for m in block.matches(t, min_similarity)]
                yield pa.RecordBatch.from_pylist([{"doc_id": d, "item_id": i, "similarity": s} for d, i, s in found], pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("similarity", pa.float64())]))

        return run

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    found = [rows.mapInArrow(search(block), "doc_id long, item_id long, similarity double") for block in item_blocks(items)]
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))


def drop_leaks(docs: DataFrame, items: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The documents that hold no item, with all their columns."""
    def holds_none(block: Items):
        def clean(texts: pd.Series) -> pd.Series:
            return pd.Series([next(block.matches(t, min_similarity), None) is None for t in texts], dtype=bool)

        return F.pandas_udf(clean, "boolean")(F.col("text").cast("binary"))

    for condition in [holds_none(block) for block in item_blocks(items)]:
        docs = docs.where(condition)
    return docs


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item and how much of it matches."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
