"""How the tokens of two tokenizers correspond: which ids cover the same bytes, counted over a whole corpus.

Both tokenizers split a text's bytes. Where tokens of both end, the text is cut into groups; a token of one tokenizer is
linked with each token of the other that shares a byte with it. Most links join an id with the id of exactly the same
bytes. A table made from both vocabularies knows these, and each task counts them in one vector as long as the
vocabulary. Only the other pairs are shuffled to be counted.

No token of either tokenizer runs from a word into the space after it. So words are aligned one by one, once each, and
a text's result is put together from its words.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm.common import stored

BLOCK_CHARS = 3_000_000
CACHED_CHARS = 6_000_000
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

TEXT_SCHEMA = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, same binary, other binary, "
    "counted array<int>, times array<long>"
)
RESULT_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)


class Aligner:
    """Both tokenizers, their tokens' bytes, and the words aligned so far."""

    def __init__(self, ranks: bytes, model: bytes):
        import sentencepiece
        import tiktoken

        vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.second.get_piece_size()
        pieces = [self.second.id_to_piece(i) for i in range(size)]
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = token
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        # Of two ids with the same bytes, the tokenizer uses the piece, not the single byte.
        own = {b: i for byte in (True, False) for i, b in enumerate(self.bytes_b) if self.second.is_byte(i) == byte and not self.second.is_control(i)}
        self.same = np.array([own.get(b, -1) for b in self.bytes_a], np.int64)
        self.length_a, self.length_b = (np.array([len(t) for t in table], np.int64) for table in (self.bytes_a, self.bytes_b))
        self.written = [b"%d%c" % (i, end) for n, ends in ((len(self.bytes_a), b",|"), (size, b",;")) for end in ends for i in range(n)]
        # A piece with a space behind another character could run across words; then only whole texts are aligned.
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces)
        self.forget()

    def forget(self):
        self.known: dict[str, int] = {}
        self.chars = 0
        self.counts = np.zeros((0, 3), np.int64)
        self.groups: list[bytes] = []
        self.starts, self.links = np.zeros(1, np.int64), np.zeros(0, np.int64)

    def encode(self, words: list[str]):
        """Ids of both tokenizers for words behind one another, and how many bytes each word takes: 0 if they are not given back."""
        joined = " ".join(words)
        a, text = self.first.encode_ordinary(" " + joined), b" " + joined.encode()
        b = list(chain.from_iterable(self.second.encode(words)))
        if b"".join(map(self.bytes_a.__getitem__, a)) == text == b"".join(map(self.bytes_b.__getitem__, b)):
            return a, b, [len(w.encode()) + 1 for w in words]
        if len(words) == 1:
            return [], [], [0]
        half = len(words) // 2
        return tuple(x + y for x, y in zip(self.encode(words[:half]), self.encode(words[half:])))

    def learn(self, words: list[str], together: bool = True):
        """Align words not met before, in one go, or texts that have to stand alone."""
        if not words:
            return
        if together:
            a, b, sizes = self.encode(words)
        else:
            a, b, sizes = (list(chain.from_iterable(part)) for part in zip(*(self.encode([w]) for w in words)))
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        ends_a, ends_b, word_ends = self.length_a[a].cumsum(), self.length_b[b].cumsum(), np.cumsum(sizes)
        is_a, is_b = np.zeros((2, word_ends[-1] + 1), np.int64)
        is_a[ends_a] = is_b[ends_b] = 1
        to_a, to_b = is_a.cumsum(), is_b.cumsum()
        before_a, before_b = to_a - is_a, to_b - is_b
        both = is_a & is_b
        to_group = both.cumsum()
        group = to_group - both
        n_a, n_b, n_groups = (np.diff(x[word_ends], prepend=0) for x in (to_a, to_b, to_group))

        cuts = np.flatnonzero(is_a | is_b)
        links = self.link(a[before_a[cuts]], b[before_b[cuts]])
        n_links = np.diff((is_a | is_b).cumsum()[word_ends], prepend=0)

        # Written order: the first tokenizer's ids of a group, then the second's.
        group_ends = np.flatnonzero(both)
        order = np.empty(len(a) + len(b), np.int64)
        b_before = np.concatenate([[0], to_b[group_ends]])
        order[np.arange(len(a)) + b_before[group[ends_a]]] = a + both[ends_a] * len(self.bytes_a)
        order[np.arange(len(b)) + to_a[group_ends][group[ends_b]]] = b + 2 * len(self.bytes_a) + both[ends_b] * len(self.bytes_b)
        written = list(map(self.written.__getitem__, order.tolist()))
        ends = (n_a + n_b).cumsum().tolist()
        self.known.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.chars += sum(map(len, words))
        self.groups += [b"".join(written[s:e]) for s, e in zip([0] + ends, ends)]
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, n_groups], axis=1)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + n_links.cumsum()])
        self.links = np.concatenate([self.links, links])

    def link(self, a, b):
        """One number for a pair of ids."""
        return a * len(self.bytes_b) + b

    def align(self, texts: list[str | None]):
        """For each text: its counts (n, 3), its groups in writing, and all links with the text each belongs to."""
        parts = [t.split(" ") if t and self.by_word else [t] if t else [] for t in texts]
        # White space beside a space is cut otherwise than a single space. Texts that have it are aligned as a whole.
        words = set().union(*parts)
        rough = {w for w in words if not w or w[0].isspace() or w[-1].isspace()}
        if rough:
            parts = [[t] if not rough.isdisjoint(own) else own for t, own in zip(texts, parts)]
        whole = {own[0] for own in parts if len(own) == 1}
        words = set().union(*parts) - whole
        if self.chars + sum(len(w) for w in words | whole if w not in self.known) > CACHED_CHARS:
            self.forget()
        self.learn(list(words.difference(self.known)))
        self.learn(list(whole.difference(self.known)), together=False)
        words = np.fromiter(map(self.known.__getitem__, chain.from_iterable(parts)), np.int64)
        owner = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
        failed = np.zeros(len(texts), bool)
        failed[owner[self.counts[words, 0] == 0]] = True
        words, owner = words[~failed[owner]], owner[~failed[owner]]
        counts = np.stack([np.bincount(owner, self.counts[words, k], len(texts)) for k in range(3)], axis=1).astype(np.int64)
        cuts = np.searchsorted(owner, np.arange(len(texts) + 1)).tolist()
        numbers = words.tolist()
        groups = [b"".join(map(self.groups.__getitem__, numbers[s:e]))[:-1] for s, e in zip(cuts, cuts[1:])]
        sizes = self.starts[words + 1] - self.starts[words]
        place = np.arange(sizes.sum()) + np.repeat(self.starts[words] - (sizes.cumsum() - sizes), sizes)
        return counts, groups, self.links[place], np.repeat(owner, sizes)


@lru_cache(maxsize=1)
def load_aligner(ranks: bytes, model: bytes) -> Aligner:
    """One pair of tokenizers for each Python worker, which keeps its known words from task to task."""
    return Aligner(ranks, model)


def texts_per(owner, values, count, dtype):
    """Each text's share of ``values`` as bytes."""
    cuts = np.searchsorted(owner, np.arange(count + 1)).tolist()
    data = values.astype(dtype)
    return [data[s:e].tobytes() for s, e in zip(cuts, cuts[1:])]


def blocks_of(batches):
    """Lists of (id, text) with about BLOCK_CHARS characters each; a longer text stands alone."""
    block, size = [], 0
    for batch in batches:
        for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if block and size + len(row[1] or "") > BLOCK_CHARS:
                yield block
                block, size = [], 0
            block.append(row)
            size += len(row[1] or "")
    if block:
        yield block


def _aligned_texts(ranks: bytes, model: bytes):
    """Rows of TEXT_SCHEMA: one per text; one per block that counts its texts by pair; one per task that counts them by id."""
    schema = pa.schema([
        ("block", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
        ("groups_sha256", pa.string()), ("same", pa.binary()), ("other", pa.binary()), ("counted", pa.list_(pa.int32())), ("times", pa.list_(pa.int64())),
    ])

    def tally(block, ids, times):
        return pa.RecordBatch.from_pylist([{"block": block, "counted": ids, "times": times}], schema)

    def run(batches):
        aligner = load_aligner(ranks, model)
        width = len(aligner.bytes_b)
        by_id = np.zeros(len(aligner.bytes_a), np.int64)
        first_block = TaskContext.get().partitionId() << 32
        for number, rows in enumerate(blocks_of(batches)):
            block, count = first_block + number, len(rows)
            counts, groups, links, owner = aligner.align([t for _, t in rows])
            a = links // width
            same = aligner.same[a] == links % width
            by_id += np.bincount(np.unique(owner[same] * len(by_id) + a[same]) % len(by_id), minlength=len(by_id))
            pairs = np.unique(owner[~same] * (len(by_id) * width) + links[~same]) % (len(by_id) * width)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(count, block)), pa.array([i for i, _ in rows], pa.int64()), *map(pa.array, counts.T),
                pa.array([sha256(g).hexdigest() if g else "" for g in groups]),
                pa.array(texts_per(owner[same], a[same], count, np.uint16), pa.binary()),
                pa.array(texts_per(owner[~same], links[~same], count, np.uint32), pa.binary()),
                pa.nulls(count, pa.list_(pa.int32())), pa.nulls(count, pa.list_(pa.int64())),
            ], schema=schema)
            yield tally(block, *np.unique(pairs, return_counts=True))
        yield tally(None, np.flatnonzero(by_id), by_id[by_id > 0])

    return run


def _scored_texts(width: int, by_id, best):
    """For the texts of one block and its pairs with their counts: rows of RESULT_SCHEMA."""

    def total(values, sizes):
        sums = np.concatenate([[0], values.cumsum()])
        ends = sizes.cumsum()
        return sums[ends] - sums[ends - sizes]

    def run(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        order = np.argsort(pairs["pair"].to_numpy())
        known, counts = pairs["pair"].to_numpy()[order], pairs["n"].to_numpy()[order]
        links = n_best = count_sum = 0
        for column, dtype in (("same", np.uint16), ("other", np.uint32)):
            cells = texts[column].to_pylist()
            values = np.frombuffer(b"".join(cells), dtype).astype(np.int64)
            sizes = np.fromiter(map(len, cells), np.int64, len(cells)) // np.dtype(dtype).itemsize
            a = values if column == "same" else values // width
            n = by_id[a] if column == "same" else counts[np.searchsorted(known, values)] if len(values) else values
            links, n_best, count_sum = links + sizes, n_best + total((n == best[a]).astype(np.int64), sizes), count_sum + total(n, sizes)
        kept = {c: texts[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256")}
        return pa.table(kept | {"n_links": links, "n_best": n_best, "count_sum": count_sum}).select(
            ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
        )

    return run


def _vector(rows, length: int):
    """A vector with the given (id, n) rows; there is one for each id of a vocabulary at most."""
    out = np.zeros(length, np.int64)
    for i, n in rows.collect():
        out[i] = n
    return out


def token_alignment(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """Per text (doc_id, text) the links between its byte-level tokens and its word-piece tokens, weighed by the corpus.

    ``ranks`` is a file of token bytes with their ranks, ``model`` a piece model that puts a space before each text.
    n_a, n_b, n_groups and n_links count tokens, groups and links. A pair's count is the number of texts that hold it
    linked; count_sum adds the counts of all links, and n_best says how many links have the highest count of their
    first id. groups_sha256 is the hash of all groups in writing. Null and empty texts, and texts that a tokenizer does
    not give back byte by byte, have zeros and an empty hash. Each row counts as a text, also where ids repeat.
    Memory in a task grows with its longest text.
    """
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _aligned_texts(ranks, model), TEXT_SCHEMA
    ))
    tallies = rows.where("counted IS NOT NULL").select("block", F.explode(F.arrays_zip("counted", "times")).alias("c"))
    tallies = tallies.select("block", F.col("c.counted").alias("pair"), F.col("c.times").alias("n"))
    aligner = load_aligner(ranks, model)
    width, length = len(aligner.bytes_b), len(aligner.bytes_a)
    by_id = _vector(tallies.where("block IS NULL").groupBy("pair").agg(F.sum("n")), length)
    pairs = tallies.where("block IS NOT NULL")
    totals = stored(pairs.groupBy("pair").agg(F.sum("n").alias("n")))
    best = np.maximum(by_id, _vector(totals.groupBy(F.floor(F.col("pair") / width).alias("a")).agg(F.max("n")), length))
    counted = pairs.select("block", "pair").join(totals.hint("merge"), "pair").select(F.col("block").alias("of_block"), "pair", "n")
    texts = rows.where("counted IS NULL").select("block", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "same", "other")
    return texts.groupBy("block").cogroup(counted.groupBy("of_block")).applyInArrow(_scored_texts(width, by_id, best), RESULT_SCHEMA)


def read_tokenizers(folder: str) -> tuple[bytes, bytes]:
    """The two vocabulary files of a tokenizer folder: token bytes with their ranks, and a piece model."""
    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as ranks, open(f"{folder}/piece_bpe_32k.model", "rb") as model:
        return ranks.read(), model.read()


def document_alignment_of(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``token_alignment`` with the tokenizers in the folder ``tokenizers`` (TOKENIZER_DIR)."""
    return token_alignment(docs, *read_tokenizers(tokenizers or os.environ["TOKENIZER_DIR"]))


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return document_alignment_of(spark.read.parquet(f"{sf_dir}/documents.parquet"))
