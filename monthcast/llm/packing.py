"""Packing of tokenised documents into training sequences of a fixed length.

Documents are counted by length. Combinations of a few lengths that fill a window are enumerated, and non-negative
least squares finds how often to use each so that the counts are used up. These windows take whole
documents. What the plan leaves over is cut and fills the remaining gaps one after the other.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthcast.llm.common import stored

WINDOW = 4096
UNIT = 64
END_OF_TEXT = 2
CACHED_WORDS = 1_000_000
CACHED_PIECES = 200_000

#: The rules that COMMON and PIECES follow. A tokenizer with other ones encodes every word in full.
NORMALIZER = {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
PRE_TOKENIZER = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
]}
#: ASCII, Latin and Cyrillic letters, dashes, quotes and the euro sign: none of them changes or combines under NFC.
COMMON = re.compile("[!-~\u00a1-\u024f\u0400-\u0481\u048a-\u052f\u2010-\u2027\u20ac]+")
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_²³¹¼½¾]+|[\d²³¹¼½¾]|(?:[^\w\s]|_)+")


class WordTokenizer:
    """A tokenizer that never joins text across white space, so each word's ids are looked up once."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.reserved = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.ids: dict[bytes, bytes] = {}
        rules = json.loads(definition)
        self.known_rules = (rules["normalizer"], rules["pre_tokenizer"]) == (NORMALIZER, PRE_TOKENIZER)
        model, byte_level = self.tokenizer.model, ByteLevel(add_prefix_space=False, use_regex=False)

        @lru_cache(maxsize=CACHED_PIECES)
        def piece_ids(piece: str) -> bytes:
            if not piece.isascii():
                piece = byte_level.pre_tokenize_str(piece)[0][0]
            return np.array([t.id for t in model.tokenize(piece)], np.uint16).tobytes()

        self.piece_ids = piece_ids

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word.

        Most of a full encoding is spent on normalising and splitting. Words of common letters and signs only need lower case and
        one expression for that, so the tokenizer's model gets their pieces directly.
        """
        found, rest, text = [b""] * len(words), [], " ".join(words)
        direct = self.known_rules and not any(r in text for r in self.reserved)
        for k, word in enumerate(words):
            if direct and COMMON.fullmatch(word):
                found[k] = b"".join(map(self.piece_ids, PIECES.findall(word.lower())))
            else:
                rest.append(k)
        if rest:
            for k, e in zip(rest, self.tokenizer.encode_batch_fast([words[k] for k in rest], add_special_tokens=False)):
                found[k] = np.array(e.ids, np.uint16).tobytes()
        return found

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Little-endian unsigned 16-bit ids of each text, closed by the end-of-text id."""
        end, out = np.uint16(END_OF_TEXT).tobytes(), []
        for text in texts:
            words = (text or b"").split()
            new = list(set(words).difference(self.ids))
            if len(self.ids) + len(new) > CACHED_WORDS:
                self.ids, new = {}, list(set(words))
            for at in range(0, len(new), 10_000):
                part = new[at : at + 10_000]
                self.ids.update(zip(part, self.encode_words([w.decode("utf-8", "replace") for w in part])))
            out.append(b"".join(map(self.ids.__getitem__, words)) + end)
        return out


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each Python worker, which keeps its known words from task to task."""
    return WordTokenizer(definition)


def tokenise(docs: DataFrame, definition: str) -> DataFrame:
    """(doc_id, n_tokens, ids) of every document; a null text has the end-of-text id only."""

    def run(batches):
        tokenizer = load_tokenizer(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = tokenizer.encode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([len(x) // 2 for x in ids], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def combinations(units: int, distinct: int = 3) -> np.ndarray:
    """Each row counts, by length in units, the documents of a combination that fills a window; up to `distinct` lengths."""
    rows: list[dict[int, int]] = []

    def extend(left: int, longest: int, chosen: dict[int, int]):
        if not left:
            rows.append(chosen)
        elif len(chosen) < distinct:
            for length in range(min(longest, left), 0, -1):
                if len(chosen) + 1 == distinct and left % length:
                    continue
                for times in range(left // length, 0, -1):
                    extend(left - times * length, length - 1, chosen | {length: times})

    extend(units, units, {})
    table = np.zeros((len(rows), units + 1))
    for row, chosen in zip(table, rows):
        row[list(chosen)] = list(chosen.values())
    return table


def least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method of Lawson and Hanson."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(6 * a.shape[0]):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        used[gain.argmax()] = True
        while True:
            fit = np.zeros(len(x))
            fit[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            low = used & (fit <= 1e-12)
            if not low.any():
                break
            step = np.min(x[low] / np.maximum(x[low] - fit[low], 1e-300))
            x += step * (fit - x)
            used &= x > 1e-12
            x[~used] = 0
        x = fit
    return x


def plan_windows(counts: dict[int, int]) -> tuple[list[tuple], int]:
    """How the documents of each length class are dealt to windows, and the number of windows.

    `counts` has the number of documents by token count (below WINDOW). Rows are (class, first rank, end rank, first window, documents a
    window, first slot). A share of each class is left out that just fills the gaps which rounding lengths up to whole units leaves.
    """
    classes, tokens, rounded = np.zeros(WINDOW // UNIT + 1), 0, 0
    for length, n in counts.items():
        unit = -(-length // UNIT)
        classes[unit] += n
        tokens, rounded = tokens + n * length, rounded + n * unit * UNIT
    table = combinations(WINDOW // UNIT)
    share = tokens / max(rounded, 1)
    times = np.floor(least_squares(table.T[1:], classes[1:] * share) + 1e-6).astype(int)
    rank, rows, window = np.zeros(len(classes), int), [], 0
    for c in np.flatnonzero(times):
        # rounding errors of the fit must not use a class up twice
        n = int(min(times[c], min((classes[u] - rank[u]) // k for u, k in enumerate(table[c]) if k)))
        slot = 0
        for u, k in enumerate(table[c].astype(int)):
            if k and n:
                rows.append((u, int(rank[u]), int(rank[u] + n * k), window, int(k), slot))
                rank[u] += n * k
                slot += int(k)
        window += n
    return rows, window


def starts(df: DataFrame, amount: str, group: str | None = None) -> DataFrame:
    """`df` with `_start`: the sum of `amount` over the rows before, in the order of (_part, _row), within `group`.

    Sums of whole parts are added up first, so only the rows of one part are ever sorted together.
    """
    by = [group] if group else []
    sums = df.groupBy(*by, "_part").agg(F.sum(amount).alias("_sum"))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = stored(sums.select(*by, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy(*by, "_part").orderBy("_row")
    return df.withColumn("_within", F.sum(amount).over(within) - F.col(amount)).join(sums, [*by, "_part"]).withColumn("_start", F.col("_before") + F.col("_within")).drop("_before", "_within")


def overlaps(pieces: DataFrame, gaps: DataFrame) -> DataFrame:
    """Lay documents (doc_id, from, _start, tokens) end to end over gaps (sequence_id, used, gap_start, gap) laid end to end."""

    def by_stretch(df, start, size):
        return df.withColumn("_stretch", F.explode(F.sequence(F.floor(F.col(start) / WINDOW), F.floor((F.col(start) + F.col(size) - 1) / WINDOW))))

    lo = F.greatest("_start", "gap_start")
    hi = F.least(F.col("_start") + F.col("tokens"), F.col("gap_start") + F.col("gap"))
    both = by_stretch(pieces, "_start", "tokens").join(by_stretch(gaps, "gap_start", "gap"), "_stretch").where((lo < hi) & (F.floor(lo / WINDOW) == F.col("_stretch")))
    return both.select("doc_id", (F.col("from") + lo - F.col("_start")).alias("start"), (hi - lo).alias("length"), "sequence_id", (F.col("used") + lo - F.col("gap_start")).alias("offset"))


def pack(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, length, sequence_id, offset) of the pieces that `tokens` (doc_id, n_tokens) is cut into.

    Every token lies in one piece. Sequences have WINDOW tokens, but for a last few whose lengths are powers of two.
    Only if the plan's gaps exceed what is left over do some stay shorter. Documents with equal ids are packed as separate ones.
    """
    spark = tokens.sparkSession
    docs = stored(tokens.select("doc_id", "n_tokens", F.monotonically_increasing_id().alias("_row")))
    docs = docs.withColumns({"_part": F.shiftright("_row", 33), "tokens": F.col("n_tokens") % WINDOW, "windows": F.floor(F.col("n_tokens") / WINDOW), "one": F.lit(1)})
    rest = docs.where("tokens > 0").withColumns({"from": F.col("windows") * WINDOW, "unit": F.ceil(F.col("tokens") / UNIT)})
    plan, planned = plan_windows({r.tokens: r["count"] for r in rest.groupBy("tokens").count().collect()})

    whole = starts(docs.where("windows > 0"), "windows").select("doc_id", "_start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("windows") - 1)).alias("k"))
    whole = whole.select("doc_id", (F.col("k") * WINDOW).alias("start"), F.lit(WINDOW).cast("long").alias("length"), (F.col("_start") + F.col("k") + planned).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    next_id = planned + (docs.agg(F.sum("windows")).first()[0] or 0)

    # at most a few hundred rows: one for each length of a used combination
    slots = spark.createDataFrame(plan, "unit long, first_rank long, end_rank long, first_window long, per_window long, first_slot long")
    ranked = starts(rest, "one", "unit").join(F.broadcast(slots), "unit", "left").withColumn("_in", F.col("_start").between(F.col("first_rank"), F.col("end_rank") - 1))
    ranked = ranked.groupBy("_row", "_part", "doc_id", "from", "tokens").agg(F.max(F.when(F.col("_in"), F.struct(
        (F.col("first_window") + F.floor((F.col("_start") - F.col("first_rank")) / F.col("per_window"))).alias("id"), (F.col("first_slot") + (F.col("_start") - F.col("first_rank")) % F.col("per_window")).alias("slot")))).alias("at"))
    ranked = stored(ranked)
    order = Window.partitionBy("at.id").orderBy("at.slot")
    placed = stored(ranked.where("at IS NOT NULL").select("doc_id", F.col("from").alias("start"), F.col("tokens").alias("length"), F.col("at.id").alias("sequence_id"), (F.sum("tokens").over(order) - F.col("tokens")).alias("offset")))

    gaps = placed.groupBy("sequence_id").agg(F.sum("length").alias("used")).where(f"used < {WINDOW}").withColumn("gap", WINDOW - F.col("used"))
    gaps = stored(starts(gaps.withColumns({"_part": F.floor(F.col("sequence_id") / 10_000), "_row": F.col("sequence_id")}), "gap").select("sequence_id", "used", F.col("_start").alias("gap_start"), "gap"))
    free = gaps.agg(F.sum("gap")).first()[0] or 0
    left = ranked.where("at IS NULL")
    more = max(0, (left.agg(F.sum("tokens")).first()[0] or 0) - free)
    extra = spark.range(more // WINDOW).select((F.col("id") + next_id).alias("sequence_id"), F.lit(0).cast("long").alias("used"), (F.col("id") * WINDOW + free).alias("gap_start"), F.lit(WINDOW).cast("long").alias("gap"))
    tail, at, next_id = [], free + more // WINDOW * WINDOW, next_id + more // WINDOW
    for bit in reversed(range(WINDOW.bit_length())):
        if more % WINDOW & 1 << bit:
            tail.append((next_id + len(tail), 0, at, 1 << bit))
            at += 1 << bit
    gaps = gaps.union(extra).union(spark.createDataFrame(tail, "sequence_id long, used long, gap_start long, gap long"))
    return placed.union(whole).union(overlaps(starts(left, "tokens"), gaps))


def packed_documents(docs: DataFrame, definition: str) -> DataFrame:
    """The pieces of all documents with their token ids (unsigned 16-bit, little-endian) and the document's token count.

    Documents without an id and ones that share an id are packed as separate ones.
    """
    tokens = stored(tokenise(docs, definition).withColumn("row", F.monotonically_increasing_id()))
    pieces = pack(tokens.select(F.col("row").alias("doc_id"), "n_tokens")).groupBy(F.col("doc_id").alias("row")).agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("pieces"))
    return tokens.join(pieces, "row").select("doc_id", "n_tokens", "ids", F.explode("pieces").alias("p")).select(
        "doc_id", "p.*", F.expr("substring(ids, int(p.start * 2 + 1), int(p.length * 2))").alias("ids"), F.col("n_tokens").alias("doc_tokens"))


def tokenizer_definition(folder: str | None = None) -> str:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    packed = packed_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_definition())

    def digest(batches):
        for batch in batches:
            sums = [crc32(np.frombuffer(x, "<u2").astype("<u4").tobytes()) for x in batch.column("ids").to_pylist()]
            yield batch.drop_columns("ids").append_column("ids_crc32", pa.array(sums, pa.int64()))

    rows = packed.mapInArrow(digest, "doc_id long, start long, length long, sequence_id long, offset long, doc_tokens long, ids_crc32 long")
    return rows.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
