"""Hard negatives: for anchor vectors, the rows of another label that score almost as high as rows of their own.

Scores are inner products. Rows are kept in parts by length, and a part's rows in buckets of similar length with a sorted list
of every coordinate. A row can reach a score only if its direction is near enough to the anchor's, which confines
each of its coordinates to a range. The ranges of the anchor's largest coordinates are looked up in the sorted lists, and
only rows inside all of them are scored exactly. Buckets too short to reach the score are passed over.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthcast.llm.common import stored

SCALE = 256
PART_ROWS = 32_768
BUCKET_ROWS = 2_048
ANCHOR_ROWS = 4_096
FOCUS = 3

FOUND = "anchor_id long, positive_id long, found_id long, score long"


def matrix(cells, width: int = 0) -> np.ndarray:
    """Rows of doubles; shorter ones end with zeros, which add nothing to a score."""
    rows = [np.frombuffer(c) for c in cells]
    out = np.zeros((len(rows), max([width, *map(len, rows)])))
    for own, row in zip(out, rows):
        own[: len(row)] = row
    return out


class Bucket:
    """Rows of similar length with a sorted list of each coordinate of their directions."""

    def __init__(self, ids, labels, rows, lengths):
        self.ids, self.labels, self.rows, self.longest = ids, labels, rows, lengths.max()
        self.directions = rows / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(self.directions, axis=0)
        self.sorted = np.take_along_axis(self.directions, self.order, axis=0).T.copy()

    def reaching(self, anchor, length: float, least: float):
        """Positions of all rows that may score ``least`` or more with the anchor, as few as the coordinates tell."""
        reach = length * self.longest
        if least > reach * (1 + 1e-12):
            return np.zeros(0, np.int64)
        if least <= 0 or reach == 0:
            return np.arange(len(self.ids))
        cosine, direction = min(least / reach, 1.0), anchor / length
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        middle = direction[focus] * cosine
        spread = np.sqrt((1 - cosine**2) * np.maximum(1 - direction[focus] ** 2, 0.0)) + 1e-9
        # Where the axis itself is near enough to the anchor, the range goes on to its end.
        low, high = np.where(-direction[focus] >= cosine, -2.0, middle - spread), np.where(direction[focus] >= cosine, 2.0, middle + spread)
        spans = [(np.searchsorted(self.sorted[f], a), np.searchsorted(self.sorted[f], b, side="right")) for f, a, b in zip(focus, low, high)]
        k = min(range(len(spans)), key=lambda i: spans[i][1] - spans[i][0])
        some = self.order[spans[k][0] : spans[k][1], focus[k]]
        inside = (self.directions[np.ix_(some, focus)] >= low) & (self.directions[np.ix_(some, focus)] <= high)
        return some[inside.all(axis=1)]


def buckets_of(ids, labels, rows):
    """Buckets from the longest rows to the shortest."""
    lengths = np.sqrt((rows * rows).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    return [Bucket(ids[o], labels[o], rows[o], lengths[o]) for o in (order[s : s + BUCKET_ROWS] for s in range(0, len(order), BUCKET_ROWS))]


def exact_scores(rows, anchor):
    """Inner products as whole numbers, also beyond what doubles hold exactly."""
    if np.abs(rows).max(initial=0.0) * np.abs(anchor).max(initial=0.0) * len(anchor) < 2**53:
        return (rows @ anchor).astype(np.int64)
    return np.array([sum(int(x) * int(y) for x, y in zip(row, anchor)) for row in rows], np.int64)


def best_first(ids, scores, count: int):
    """The ``count`` highest scores, ties by smaller id."""
    order = np.lexsort((ids, -scores))[:count]
    return ids[order], scores[order]


def nearest_in(buckets, anchor_id: int, label: int, anchor, length: float, same: bool, bounds, count: int):
    """For each (lowest, highest) of ``bounds``: the first ``count`` rows of the same, or of another, label with such a score."""
    none = np.zeros(0, np.int64)
    found = [(none, none)] * len(bounds)
    for bucket in buckets:
        # A full list only takes rows that score as much as its last one.
        least = min((max(low, scores[-1]) if len(scores) == count else low) for (low, _), (_, scores) in zip(bounds, found))
        some = bucket.reaching(anchor, length, least)
        some = some[(bucket.labels[some] == label) == same]
        some = some[bucket.ids[some] != anchor_id]
        if len(some):
            ids, scores = bucket.ids[some], exact_scores(bucket.rows[some], anchor)
            for k, (low, high) in enumerate(bounds):
                fits = (scores >= low) & (scores <= high)
                found[k] = best_first(np.append(found[k][0], ids[fits]), np.append(found[k][1], scores[fits]), count)
    return found


def _search(same: bool, share: float, count: int):
    """Rows of FOUND for one part of the table and one block of anchors.

    Anchors come with their positives (found_id, score) if negatives are sought: those from ``share`` of a positive's score up to it.
    """

    def run(part: pa.Table, anchors: pa.Table) -> pa.Table:
        ids, labels = part["id"].to_numpy(), part["label"].to_numpy()
        queries = matrix(anchors["vector"].to_pylist())
        rows = matrix(part["vector"].to_pylist(), queries.shape[1])
        queries = np.pad(queries, ((0, 0), (0, rows.shape[1] - queries.shape[1])))
        own = {x: buckets_of(ids[labels == x], labels[labels == x], rows[labels == x]) for x in set(anchors["label"].to_pylist())} if same else None
        every = None if same else buckets_of(ids, labels, rows)
        out = []
        positives = [[None]] * len(queries) if same else anchors["positives"].to_pylist()
        for i, label, anchor, wanted in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), queries, positives):
            limits = [(-np.inf, np.inf)] if same else [(-(-share * p["score"] // 100), p["score"]) for p in wanted]
            buckets = own[label] if same else every
            found = nearest_in(buckets, i, label, anchor, float(np.sqrt(anchor @ anchor)), same, limits, count)
            for p, (found_ids, scores) in zip(wanted, found):
                out.append((np.full(len(found_ids), i), np.full(len(found_ids), -1 if same else p["found_id"]), found_ids, scores))
        names = ["anchor_id", "positive_id", "found_id", "score"]
        return pa.table([np.concatenate(c).astype(np.int64) for c in zip(*out)] if out else [pa.array([], pa.int64())] * 4, names=names)

    return run


def whole_numbers(rows: DataFrame, id_column: str, vector_column: str, label_column: str, scale: int) -> DataFrame:
    """(id, label, vector, length) of usable rows, each component x as floor(scale * x)."""

    def run(batches):
        for batch in batches:
            cells = [np.floor(scale * np.asarray(v, np.float64)) for v in batch.column(2).to_pylist()]
            lengths = [float(np.sqrt(v @ v)) for v in cells]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([v.tobytes() for v in cells], pa.binary()), pa.array(lengths, pa.float64())],
                ["id", "label", "vector", "length"],
            )

    usable = rows.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), F.col(vector_column).cast("array<double>").alias("v"))
    usable = usable.where("id IS NOT NULL AND label IS NOT NULL AND v IS NOT NULL")
    usable = usable.where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    return usable.mapInArrow(run, "id long, label long, vector binary, length double")


def _first(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The best ``count`` rows for each key with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = SCALE,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """Hard negatives of the rows for which ``is_anchor``, a condition on the column id, holds.

    A row's score is its inner product with the anchor, each component x taken as floor(scale * x). An anchor's positives are its
    ``positives`` best rows of the same label. For each of them, up to ``negatives`` rows of other labels are returned whose
    score lies between ``percent`` percent of the positive's and the positive's own, best first. Ties go to smaller ids.
    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Rows with a null id, label or vector, or a component that is null or not finite, take no part. Of several rows with one
    id, the first by label and vector counts. A shorter vector counts as filled up with zeros. Scores have to fit a long.
    """
    items = whole_numbers(rows, id_column, vector_column, label_column, scale)
    items = stored(items.groupBy("id").agg(F.min(F.struct("label", "vector", "length")).alias("r")).select("id", "r.*"))
    count = items.count()
    parts = -(-count // PART_ROWS) or 1
    # The id spreads rows of equal length, such as copies, over several parts.
    table = stored(items.repartitionByRange(parts, "label", F.desc("length"), "id").withColumn("part", F.spark_partition_id()))
    anchors = table.where(is_anchor)
    blocks = -(-anchors.count() // ANCHOR_ROWS) or 1
    anchors = stored(anchors.select("id", "label", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")))

    def searched(asking: DataFrame, same: bool, places: DataFrame, found: int) -> DataFrame:
        """Every anchor looks through its ``places`` (label, part); a part is copied once for each block of anchors that asks."""
        asking = asking.join(places, "label") if same else asking.crossJoin(places)
        asked = asking.select("block", "part").distinct()
        copies = table.join(asked.hint("broadcast") if blocks * parts < 100_000 else asked, "part").select(
            F.col("part").alias("p"), F.col("block").alias("b"), "id", "label", "vector"
        )
        return copies.groupBy("p", "b").cogroup(asking.groupBy("part", "block")).applyInArrow(_search(same, percent, found), FOUND)

    here = table.select("label", "part").distinct()
    best = _first(searched(anchors, True, here, positives), ["anchor_id"], positives)
    lists = best.where("score >= 0").groupBy("anchor_id").agg(F.collect_list(F.struct("found_id", "score")).alias("positives"))
    lists = stored(anchors.join(lists.withColumnRenamed("anchor_id", "id"), "id"))
    found = searched(lists, False, table.select("part").distinct(), negatives)
    found = _first(found, ["anchor_id", "positive_id"], negatives)
    known = lists.select(F.col("id").alias("anchor_id"), F.explode("positives").alias("p")).select(
        "anchor_id", F.col("p.found_id").alias("positive_id"), F.col("p.score").alias("positive_score")
    )
    return found.join(known, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
