"""Near-duplicate documents by SimHash: fingerprints that differ in a few bits belong together.

A fingerprint has 64 bits. To find all pairs at `max_bits` or fewer differing bits, it is cut into so few
segments that one of them differs by at most one bit. Every segment is indexed under each of its variants
with one bit masked out, so that such a pair shares a variant and an equality join finds it.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm.common import components, stored

BITS = 64
SEED = 42


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of the word shingles of a text; 0 for a text without words.

    A-Z are lower-cased, words end at ASCII white space, and a bit is set if it is set in over half
    the shingles' XXH64 hashes. A text shorter than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(len(words) - shingle_words + 1, 1)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype=np.uint64, count=n)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, n, 1 << 16):
        octets = hashes[part : part + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, bits) of every document; bits is the fingerprint as a signed long. A null text has no words."""

    def run(batches):
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "bits"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, bits long")


def near_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs (bits_a, bits_b) of distinct fingerprints at `max_bits` or fewer differing bits.

    `max_bits // 2 + 1` segments leave at most one differing bit in one of them.
    """
    segments = max_bits // 2 + 1
    edges = [BITS * k // segments for k in range(segments + 1)]
    # one variant for each bit of the fingerprint: its segment without that bit, told apart by the bit's number
    masks = [(1 << hi) - (1 << lo) & ~(1 << bit) for lo, hi in zip(edges, edges[1:]) for bit in range(lo, hi)]
    signed = [m - (1 << BITS) if m >> 63 else m for m in masks]
    table = F.array(*[F.struct(F.lit(bit).alias("bit"), F.lit(m).cast("long").alias("mask")) for bit, m in enumerate(signed)])
    index = prints.select("bits", F.explode(table).alias("x")).select("x.bit", F.col("bits").bitwiseAND(F.col("x.mask")).alias("variant"), "bits")
    a, b = index.withColumnRenamed("bits", "bits_a"), index.withColumnRenamed("bits", "bits_b")
    near = F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b"))) <= max_bits
    # the index is many times its table's size, which Spark would judge a broadcast by
    return a.hint("merge").join(b, (a.bit == b.bit) & (a.variant == b.variant) & (a.bits_a < b.bits_b) & near).select("bits_a", "bits_b").distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents are in one component if a chain of fingerprints, each `max_bits` or fewer bits from the next,
    connects them; its smallest doc_id names it. Equal fingerprints are joined into one class first, so
    copies never meet as pairs. Null and empty texts share the fingerprint of zeros. Repeated rows are kept.
    """
    prints = stored(fingerprints(docs, shingle_words))
    classes = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    pairs = near_fingerprints(classes.select("bits"), max_bits)
    first = lambda side, name: classes.select(F.col("bits").alias(side), F.col("first_id").alias(name))
    linked = components(pairs.join(first("bits_a", "a"), "bits_a").join(first("bits_b", "b"), "bits_b").select("a", "b"))
    # most classes stand alone: only the few that are linked to a smaller one change their component
    moved = stored(classes.join(linked, F.col("first_id") == F.col("id")).select("bits", "first_id", "component_id").union(
        classes.join(linked, F.col("first_id") == F.col("id"), "left_anti").select("bits", "first_id", F.col("first_id"))))
    return prints.join(moved, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_of_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents whose id names their component: one of each group of near copies."""
    groups = simhash_groups(docs, shingle_words, max_bits).where("doc_id = component_id").select("doc_id")
    return docs.join(groups.distinct(), "doc_id", "left_semi").select(docs.columns)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies over all documents: 3-word shingles, at most 2 differing bits."""
    return simhash_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=3, max_bits=2)
