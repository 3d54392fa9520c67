"""Passages that repeat within or across documents: a radix sort of all suffixes, as deep as a passage is long.

Only groups of suffixes that agree in their first PASSAGE bytes matter, so the order within a depth is free, and so is
which bytes serve as the most significant digit. Here it is a stretch chosen by the suffix's own bytes (ANCHOR bytes
from the place in it with the lowest hash). Neighbouring suffixes then mostly share their digit and travel as
one run. Each pass groups by a further digit: runs first, then pieces of them, then single suffixes. A group of
one is done, and so is a run that repeats as a whole. Only what is left is split by the next pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from monthcast.llm.common import stored

PASSAGE = 400
ANCHOR = 128
PIECE = 16
CHUNK = 1 << 20
BATCH_ROWS = 500

#: A run or piece: suffixes that start `low` to `high` bytes before the anchor at byte `at`.
RUN = "doc_id long, anchor long, at long, low int, high int"


def runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, end start and anchor of each run of the suffixes of a text that have PASSAGE bytes."""
    found = []
    for base in range(0, len(text) - PASSAGE + 1, CHUNK - PASSAGE + 1):
        part = text[base : base + CHUNK]
        if len(part) < PASSAGE:
            break
        words = np.ndarray(len(part) - 7, "<u8", part, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
        words ^= words >> np.uint64(31)
        words *= np.uint64(0xD6E8FEB86659FD93)
        # the place rides in the low bits: the first of equal hashes wins
        lowest = (words & np.uint64(-CHUNK % (1 << 64)) | np.arange(len(words), dtype=np.uint64))[: len(part) - ANCHOR + 1]
        span, width = PASSAGE - ANCHOR + 1, 1
        while 2 * width <= span:
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        lowest = np.minimum(lowest[: len(lowest) - span + width], lowest[span - width :])
        anchor = (lowest & np.uint64(CHUNK - 1)).astype(np.int64)
        start = np.flatnonzero(np.diff(anchor, prepend=-1))
        found.append((base + start, base + np.append(start[1:], len(anchor)), base + anchor[start]))
        if base + CHUNK >= len(text):
            break
    return tuple(np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in range(3))


def small_batches(batches):
    """The same rows in batches of BATCH_ROWS documents, as a document's runs and pieces take several times its own memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(at, BATCH_ROWS)


def _signed(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


def first_digits(rows: DataFrame) -> DataFrame:
    """All runs, with the anchor's bytes as their first digit (hashed) and a hash of all their bytes."""

    def run(batches):
        for batch in small_batches(batches):
            ids, parts, anchor, whole = [], [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                first, end, at = runs(text)
                ids.append(np.full(len(at), doc))
                parts.append((at, at - end + 1, at - first))
                anchor += [xxh64_intdigest(text[a : a + ANCHOR]) for a in at.tolist()]
                whole += [xxh64_intdigest(text[s : e + PASSAGE - 1]) for s, e in zip(first.tolist(), end.tolist())]
            at, low, high = (np.concatenate([p[k] for p in parts] or [np.zeros(0, np.int64)]) for k in range(3))
            ids = np.concatenate(ids or [np.zeros(0, np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array(ids.astype(np.int64)), _signed(anchor), pa.array(at), pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32)), _signed(whole)], ["doc_id", "anchor", "at", "low", "high", "whole"])

    return rows.mapInArrow(run, f"{RUN}, whole long")


def next_digits(texts: DataFrame, parts: DataFrame, size: int) -> DataFrame:
    """Cut runs into pieces of `size` suffixes. `core` hashes the bytes that all suffixes of a piece share, `whole` all its bytes."""

    def run(batches):
        for batch in small_batches(batches):
            out, core, whole = [], [], []
            for doc, text, parts in zip(*(c.to_pylist() for c in batch.columns)):
                for p in parts:
                    for piece in range(p["low"] // size, p["high"] // size + 1):
                        low, high, at = max(p["low"], piece * size), min(p["high"], piece * size + size - 1), p["at"]
                        out.append((doc, p["anchor"], at, low, high, piece, p["open"]))
                        core.append(xxh64_intdigest(text[at - piece * size : at - piece * size - size + 1 + PASSAGE]))
                        whole.append(xxh64_intdigest(text[at - high : at - low + PASSAGE]))
            columns = list(zip(*out)) or [()] * 7
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.bool_()]
            names = ["doc_id", "anchor", "at", "low", "high", "piece", "open"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)] + [_signed(core), _signed(whole)], [*names, "core", "whole"])

    by_doc = parts.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "at", "low", "high", "open")).alias("parts"))
    return texts.join(by_doc, "doc_id").select("doc_id", "text", "parts").mapInArrow(run, f"{RUN}, piece int, open boolean, core long, whole long")


def sort_pass(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One pass over pieces: (the open ones that repeat as a whole, what the next pass has to split).

    Pieces with equal bytes are one class, and one of them speaks for all in the next pass. A class goes on if its core
    occurs in another class too, and if some piece there is still open.
    """
    pieces = stored(pieces)
    key = ["anchor", "piece", "low", "high", "whole"]
    classes = stored(pieces.groupBy(*key, "core").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "at")).alias("first"), F.bool_or("open").alias("open")))
    repeated = pieces.where("open").join(stored(classes.where("n > 1 AND open").select(*key)), key).select("doc_id", "at", "low", "high")
    still_open = F.col("open") & (F.col("n") == 1)
    cores = stored(classes.groupBy("anchor", "piece", "core").agg(F.count("*").alias("m"), F.bool_or(still_open).alias("any_open")).where("m > 1 AND any_open").drop("m", "any_open"))
    rest = classes.join(cores, ["anchor", "piece", "core"]).select("first.doc_id", "anchor", "first.at", "low", "high", still_open.alias("open"))
    return stored(repeated), stored(rest)


def drop_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_bytes, n_removed, n_spans) of every document; `text` is binary, without the repeated passages.

    Removed is each byte that lies in a string of PASSAGE bytes which also starts elsewhere, in any document or the same
    one. A null text is empty. Ids must be unique and not null.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    found = stored(first_digits(rows.where(F.octet_length("text") >= PASSAGE)))
    shared = stored(found.groupBy("anchor").count().where("count > 1").select("anchor"))
    found = stored(found.join(shared, "anchor"))
    texts = stored(rows.join(found.select("doc_id").distinct(), "doc_id"))

    pieces = found.withColumns({"piece": F.lit(0), "core": F.col("anchor"), "open": F.lit(True)})
    repeated, rest = sort_pass(pieces)
    removed = [repeated]
    for size in (PIECE, 1):
        repeated, rest = sort_pass(next_digits(texts, rest, size))
        removed.append(repeated)
    spans = removed[0].union(removed[1]).union(removed[2]).select("doc_id", F.struct((F.col("at") - F.col("high")).alias("start"), (F.col("at") - F.col("low") + PASSAGE).alias("end")).alias("span"))
    spans = stored(spans.groupBy("doc_id").agg(F.sort_array(F.collect_list("span")).alias("spans")))

    def cut(batches):
        for batch in small_batches(batches):
            out = []
            for doc, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                kept, end, count = [], 0, 0
                for span in spans:
                    if span["start"] > end or not count:
                        kept.append(text[end : span["start"]])
                        count += 1
                    end = max(end, span["end"])
                kept.append(text[end:])
                left = b"".join(kept)
                out.append((doc, left, len(text), len(text) - len(left), count))
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if k == 1 else pa.int64()) for k, c in enumerate(columns)], ["doc_id", "text", "n_bytes", "n_removed", "n_spans"])

    changed = texts.join(spans, "doc_id").select("doc_id", "text", "spans").mapInArrow(cut, "doc_id long, text binary, n_bytes long, n_removed long, n_spans long")
    zero = F.lit(0).cast("long")
    same = rows.join(spans.select("doc_id"), "doc_id", "left_anti").select("doc_id", "text", F.octet_length("text").cast("long").alias("n_bytes"), zero.alias("n_removed"), zero.alias("n_spans"))
    return changed.union(same)


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats, with a checksum of what is left."""
    kept = drop_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
