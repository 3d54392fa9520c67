"""Line deduplication: of all lines that are equal or differ by a few edits, the first one stays.

Equal lines are one class by their hash. Near lines are found by cutting each line into one more segment than edits
are allowed, so that one segment stays whole. Segments are indexed with their place and the line's length, and
other lines probe the places where that segment can lie. Pairs are verified by a banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from monthcast.llm.common import components, possibly_in, stored

#: Shorter lines ("Yes.", "Contents") repeat by chance and stay.
MIN_BYTES = 20
#: Edits are looked for from this length on, where they are a small part of a line.
MIN_NEAR_BYTES = 40
MAX_EDITS = 2


def segments(length: int, edits: int) -> Iterator[tuple[int, int]]:
    """Start and length of the edits + 1 segments of a line; the last ones take the remainder."""
    size, longer, start = length // (edits + 1), length % (edits + 1), 0
    for k in range(edits + 1):
        own = size + (k > edits - longer)
        yield start, own
        start += own


def index_keys(line: bytes, edits: int) -> list[int]:
    n = len(line)
    return [xxh64_intdigest(line[p : p + s], n << 4 | k) for k, (p, s) in enumerate(segments(n, edits))]


def probe_keys(line: bytes, edits: int) -> list[int]:
    """Keys of the segments that an equally long or shorter line within `edits` may share with this one.

    A segment that stays whole is moved by the edits before it, and by the length difference less the edits
    after it; only the starts that both allow are probed.
    """
    n, keys = len(line), []
    for shorter in range(max(n - edits, 1), n + 1):
        for k, (p, s) in enumerate(segments(shorter, edits)):
            first = max(0, p - k, p + (n - shorter) - (edits - k))
            last = min(n - s, p + k, p + (n - shorter) + (edits - k))
            keys += [xxh64_intdigest(line[q : q + s], shorter << 4 | k) for q in range(first, last + 1)]
    return keys


def parities(line: bytes) -> int:
    """Which of 32 classes of bytes (low bits) and 32 classes of byte pairs (high bits) occur an odd number of times.

    One edit changes two of the low bits and four of the high bits at most.
    """
    octets = np.frombuffer(line, np.uint8).astype(np.uint64)
    pairs = (octets[:-1] * np.uint64(7) + octets[1:]) % np.uint64(32) + np.uint64(32)
    one = np.uint64(1)
    return int(np.bitwise_xor.reduce(one << octets % np.uint64(32)) ^ np.bitwise_xor.reduce(one << pairs))


def within_edits(a: bytes, b: bytes, edits: int) -> bool:
    """Whether the edit distance of a and b is `edits` or less.

    Bit d of `reached[e]` says that e edits can lead to the cell `d - edits` off the main diagonal; one step
    over `a` moves the whole band at once.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    short = min(len(a), len(b))
    at = np.flatnonzero(np.frombuffer(a, np.uint8, short) != np.frombuffer(b, np.uint8, short))
    start = int(at[0]) if len(at) else short
    a, b = a[start:], b[start:]
    band = (1 << 2 * edits + 1) - 1
    reached = [((1 << e + 1) - 1) << edits & band for e in range(edits + 1)]
    padded = bytes(edits) + b + bytes(2 * edits)
    for i, c in enumerate(a):
        same = 0
        for d in range(2 * edits + 1):
            same |= (padded[i + d] == c and edits <= i + d < edits + len(b)) << d
        new = [reached[0] & same]
        for e in range(1, edits + 1):
            new.append((reached[e] & same | reached[e - 1] | reached[e - 1] >> 1 | new[e - 1] << 1) & band)
        if not new[-1]:
            return False
        reached = new
    return bool(reached[-1] >> (len(b) - len(a) + edits) & 1)


def _lines(text: bytes | None) -> Iterator[tuple[int, bytes, int]]:
    """Number, bytes and hash of each line that takes part."""
    for number, line in enumerate((text or b"").split(b"\n")):
        line = line.strip()
        if len(line) >= MIN_BYTES:
            yield number, line, xxh64_intdigest(line)


def _batch(columns: dict[str, np.ndarray | list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.array(v, np.uint64).view(np.int64)) for v in columns.values()], list(columns))


def occurrences(rows: DataFrame) -> DataFrame:
    """(line, doc_id, number) of every line that takes part; `line` is its hash."""

    def run(batches):
        for batch in batches:
            found = [(h, i, n) for i, t in zip(*(c.to_pylist() for c in batch.columns)) for n, _, h in _lines(t)]
            line, doc, number = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(np.array(line, np.uint64).view(np.int64)), pa.array(doc, pa.int64()), pa.array(number, pa.int32())], ["line", "doc_id", "number"])

    return rows.mapInArrow(run, "line long, doc_id long, number int")


def near_candidates(rows: DataFrame, edits: int) -> DataFrame:
    """(a, b): hashes of lines that share a segment in a possible place. A task emits each of its lines once.

    Lines that share a segment but differ in more bytes than `edits` can change are not paired: many
    copies of a line with another word each would otherwise all meet.
    """

    def keys_by(make):
        def run(batches):
            seen: set[int] = set()
            for batch in batches:
                keys, lines, odd = [], [], []
                for text in batch.column(1).to_pylist():
                    for _, line, h in _lines(text):
                        if len(line) >= MIN_NEAR_BYTES and h not in seen:
                            seen.add(h)
                            own = make(line, edits)
                            keys += own
                            lines += [h] * len(own)
                            odd += [parities(line)] * len(own)
                yield _batch({"key": keys, "line": lines, "odd": odd})

        return run

    index = rows.mapInArrow(keys_by(index_keys), "key long, line long, odd long").withColumnsRenamed({"line": "a", "odd": "odd_a"})
    probes = rows.mapInArrow(keys_by(probe_keys), "key long, line long, odd long").withColumnsRenamed({"line": "b", "odd": "odd_b"})
    changed = F.col("odd_a").bitwiseXOR(F.col("odd_b"))
    singles, pairs = F.bit_count(changed.bitwiseAND(F.lit((1 << 32) - 1))), F.bit_count(F.shiftrightunsigned(changed, 32))
    similar = (F.col("a") != F.col("b")) & (singles <= 2 * edits) & (pairs <= 4 * edits)
    return index.hint("merge").join(probes, "key").where(similar).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_lines(rows: DataFrame, first: DataFrame, edits: int) -> DataFrame:
    """(a, b): hashes of lines within `edits` edits. Only candidates' texts are taken out of the documents."""
    pairs = stored(near_candidates(rows, edits))
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct().join(first, "line").groupBy("doc_id").agg(F.collect_list("number").alias("numbers")))

    def cut(batches):
        for batch in batches:
            found = {}
            for text, numbers in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                split = text.split(b"\n")
                found |= {xxh64_intdigest(line): line for n in numbers if (line := split[n].strip())}
            yield pa.RecordBatch.from_arrays([pa.array(np.array(list(found), np.uint64).view(np.int64)), pa.array(list(found.values()), pa.binary())], ["line", "text"])

    texts = stored(possibly_in(rows, wanted).join(wanted, "doc_id").select("text", "numbers").mapInArrow(cut, "line long, text binary").dropDuplicates(["line"]))

    def verify(batches):
        for batch in batches:
            same = [within_edits(x, y, edits) for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    side = lambda name: texts.select(F.col("line").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def repeated_lines(docs: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """(doc_id, number) of every line to remove, numbered from 0 in its document.

    Of the lines that equality and near links connect, the one with the smallest (doc_id, number) stays. White
    space at a line's ends does not count. Documents without text or id have no lines here.
    """
    rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    found = stored(occurrences(rows))
    first = stored(found.groupBy("line").agg(F.min(F.struct("doc_id", "number")).alias("f"), F.count("*").alias("n")))
    places = first.select("line", "f.doc_id", "f.number")
    near = stored(components(near_lines(rows, places, edits)))
    # a component is named by a hash; its first place is the smallest of its members' places
    member = near.withColumnRenamed("id", "line").union(near.select("component_id", "component_id").distinct())
    member = stored(member.join(first, "line"))
    lead = stored(member.groupBy("component_id").agg(F.min("f").alias("lead")))
    joined = member.join(lead, "component_id").select("line", "lead")
    repeated = first.where("n > 1").join(member.select("line"), "line", "left_anti").select("line", F.col("f").alias("lead")).union(joined)
    return found.join(stored(repeated), "line").where(F.struct("doc_id", "number") != F.col("lead")).select("doc_id", "number")


def drop_repeated_lines(docs: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """The documents without their repeated lines. One left without any text goes; all others keep their columns."""
    numbers = repeated_lines(docs, edits).groupBy("doc_id").agg(F.collect_set("number").alias("_numbers"))
    joined = docs.join(stored(numbers), "doc_id", "left")
    kept = F.array_join(F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains("_numbers", i)), "\n")
    return joined.withColumn("text", F.when(F.col("_numbers").isNull(), F.col("text")).otherwise(kept)).where("_numbers IS NULL OR trim(text) != ''").select(docs.columns)


def document_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document with repeated lines: how many, and their numbers."""
    found = repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.groupBy("doc_id").agg(F.count("*").alias("n_removed"), F.sort_array(F.collect_set("number")).alias("removed_lines"))
