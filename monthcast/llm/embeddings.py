"""Near-duplicate embeddings: groups of vectors that a chain of high cosines connects.

Vectors are dealt over shards with one small-world graph each, and every vector queries every shard. Before that, each
shard is audited once with a fixed number of true links; the beam of its searches widens until enough of them are found.

Shards and blocks of queries are sized by the numbers they hold, so a task needs the same memory however many or wide the vectors are.
Graphs travel as short pieces, as one value would have to fit in memory several times over.
"""

from __future__ import annotations

import math
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm.common import components, stored
from monthcast.llm.hnsw import SmallWorld

MIN_COSINE = 0.95
#: Components of all vectors of a shard or a block of queries: 200,000 vectors of 64.
PART_VALUES = 12_800_000
LEAST_SHARDS = 4
#: Smaller tables have blocks of QUERY_ROWS, up to SMALL_BLOCKS of them, so that all cores have work.
QUERY_ROWS, SMALL_BLOCKS = 8_000, 8
PIECE_BYTES = 4096
BEAM = 32
MIN_RECALL = 0.97
AUDITED_LINKS = 1_000
#: A vector in a large group must not fill the audit alone.
LINKS_A_QUERY = 10
#: Vectors that may ask in an audit: a small table has all of them ask, a large one this share.
AUDIT_QUERIES, AUDIT_SHARE = 20_000, 1 / 500


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, numbers of copies and unit vectors, in the order of the ids."""
    order = np.argsort(table["id"].to_numpy())
    v = table["v"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)[order]
    v = v / np.abs(v).max(axis=1, keepdims=True)
    return table["id"].to_numpy()[order], table["copies"].to_numpy()[order], v / np.linalg.norm(v, axis=1, keepdims=True)


def graph_pieces(ids: np.ndarray, copies: np.ndarray, x: np.ndarray, graph: SmallWorld) -> list[bytes]:
    """A shard with its graph in pieces. The graph's own copy of the vectors is left out."""
    whole = memoryview(pickle.dumps((ids, copies, x, graph.order, graph.sizes, graph.links), protocol=5))
    return [bytes(whole[at : at + PIECE_BYTES]) for at in range(0, len(whole), PIECE_BYTES)]


def joined_graph(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, SmallWorld]:
    """Ids, numbers of copies, unit vectors and graph of a shard from its rows (place, piece)."""
    pieces = table["piece"].to_pylist()
    ids, copies, x, order, sizes, links = pickle.loads(b"".join([pieces[k] for k in np.argsort(table["place"].to_numpy())]))
    return ids, copies, x, SmallWorld.of_parts(x, order, sizes, links)


def _lowest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every id in the pairs (a, b), the lowest id that the pairs connect it with."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, low = ends[: len(a)], ends[len(a) :], np.arange(len(ids))
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = np.minimum(new, new[new])
        if (new == low).all():
            return ids, ids[low]
        low = new


def true_links(graph: SmallWorld, ids: np.ndarray, own: np.ndarray, queries: np.ndarray, min_cosine: float, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """AUDITED_LINKS links to vectors of a shard: the vectors that ask, one for each link, and the places of those to find.

    Queries are compared with the whole shard until enough links are known; a vector's link with itself does not count. If the
    queries have too few, vectors of the shard are turned by up to the angle of a link, and these ask for them.
    """
    order, rows, asking, places, known = draw.permutation(len(queries)), int(np.clip(32_000_000 // len(ids), 1, 1000)), [], [], 0
    for at in range(0, len(order), rows):
        part = order[at : at + rows]
        q, v = np.nonzero(queries[part].astype(np.float32) @ graph.x.T >= min_cosine + 1e-5)
        q, v = part[q], graph.order[v]
        other = own[q] != ids[v]
        q, v = q[other], v[other]
        number = np.arange(len(q))
        few = number - np.maximum.accumulate(np.where(np.diff(q, prepend=-1) != 0, number, 0)) < LINKS_A_QUERY
        asking.append(queries[q[few]])
        places.append(v[few])
        known += int(few.sum())
        if known >= AUDITED_LINKS:
            break
    node = draw.integers(0, len(ids), max(0, AUDITED_LINKS - known))
    x = graph.x[node].astype(float)
    aside = draw.normal(size=x.shape)
    aside -= np.einsum("nd,nd->n", aside, x)[:, None] * x
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    cosine = draw.uniform(min(min_cosine + 1e-4, 1), 1, (len(x), 1))
    return np.concatenate([*asking, cosine * x + np.sqrt(1 - cosine**2) * aside]), np.concatenate([*places, graph.order[node]])


def audited_beam(graph: SmallWorld, ids: np.ndarray, own: np.ndarray, queries: np.ndarray, min_cosine: float) -> int:
    """The beam, doubled from BEAM on, that finds MIN_RECALL of a shard's true links."""
    beam = BEAM
    if beam >= len(ids):
        return beam
    asking, places = true_links(graph, ids, own, queries, min_cosine, np.random.default_rng(7))
    exact = np.arange(len(places)) * len(ids) + places
    while beam < len(ids):
        q, v = graph.within(asking.astype(np.float32), min_cosine - 1e-5, beam)
        if np.isin(exact, q * len(ids) + v).sum() >= MIN_RECALL * len(exact):
            break
        beam *= 2
    return beam


def search_shard(graph: SmallWorld, vectors: np.ndarray, queries: np.ndarray, min_cosine: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) with a cosine of `min_cosine` or more in double precision."""
    q, v = graph.within(queries.astype(np.float32), min_cosine - 1e-5, beam)
    pairs = np.unique(q * len(vectors) + v)
    q, v = np.divmod(pairs, len(vectors))
    sure = np.concatenate([np.einsum("nd,nd->n", queries[q[k : k + 100_000]], vectors[v[k : k + 100_000]]) >= min_cosine for k in range(0, len(q), 100_000)] or [np.zeros(0, bool)])
    return q[sure], v[sure]


def near_embeddings(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of `vectors` (vec_id, embedding).

    Equal vectors form one class first. Vectors that are null, empty or zero, or hold a null or non-finite component, link with
    nothing. Vectors of different lengths never link. A null vec_id stands alone. Repeated ids count as different vectors.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = stored(rows.withColumn("v", F.when(finite & F.col("vec_id").isNotNull(), F.col("v"))))
    classes = rows.where("v IS NOT NULL").groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    classes = stored(classes.withColumn("size", F.size("v")))
    n, values = classes.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    parts = math.ceil(values / PART_VALUES)
    shards, blocks = max(LEAST_SHARDS, parts), max(1, parts, min(SMALL_BLOCKS, math.ceil(n / QUERY_ROWS)))

    def build(key: tuple, table: pa.Table) -> pa.Table:
        ids, copies, x = _matrix(table)
        pieces = graph_pieces(ids, copies, x, SmallWorld(x))
        every = lambda k: pa.array(np.full(len(pieces), key[k].as_py(), np.int32))
        return pa.table({"size": every(0), "shard": every(1), "place": pa.array(np.arange(len(pieces), dtype=np.int32)), "piece": pa.array(pieces, pa.binary())})

    placed = classes.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    graphs = stored(placed.groupBy("size", "shard").applyInArrow(build, "size int, shard int, place int, piece binary"))

    def audit(key: tuple, queries: pa.Table, graph: pa.Table) -> pa.Table:
        schema = pa.schema([("size", pa.int32()), ("shard", pa.int32()), ("beam", pa.int32())])
        if not graph.num_rows:
            return schema.empty_table()
        ids, _, y, world = joined_graph(graph)
        own, _, x = _matrix(queries) if queries.num_rows else (ids[:0], None, y[:0])
        return pa.table([[key[0].as_py()], [key[1].as_py()], [audited_beam(world, ids, own, x, min_cosine)]], schema=schema)

    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    share = max(AUDIT_SHARE, min(1, AUDIT_QUERIES / max(n, 1)))
    asking = classes.where(F.pmod(F.xxhash64("id", F.lit(2)), F.lit(1_000_000)) < share * 1_000_000).withColumn("shard", every_shard)
    beams = stored(asking.groupBy("size", "shard").cogroup(graphs.groupBy("size", "shard")).applyInArrow(audit, "size int, shard int, beam int"))

    def search(queries: pa.Table, graph: pa.Table) -> pa.Table:
        schema = pa.schema([("id", pa.int64()), ("links", pa.int64()), ("lowest", pa.int64())])
        if not queries.num_rows or not graph.num_rows:
            return schema.empty_table()
        (own, _, x), (ids, copies, y, world) = _matrix(queries), joined_graph(graph)
        q, v = search_shard(world, y, x, min_cosine, graph["beam"][0].as_py())
        other = own[q] != ids[v]
        q, v = q[other], v[other]
        links = np.bincount(q, copies[v], len(own)).astype(np.int64)
        linked, lowest = _lowest_linked(own[q], ids[v])
        some = np.flatnonzero(links)
        none = np.zeros(len(linked), np.int64)
        return pa.table([np.concatenate([own[some], linked]), np.concatenate([links[some], none]), np.concatenate([own[some], lowest])], schema=schema)

    queries = classes.withColumns({"block": F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int"), "shard": every_shard})
    everywhere = graphs.join(F.broadcast(beams), ["size", "shard"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    key = ["size", "block", "shard"]
    found = stored(queries.groupBy(*key).cogroup(everywhere.groupBy(*key)).applyInArrow(search, "id long, links long, lowest long"))

    group = components(found.select(F.col("id").alias("a"), F.col("lowest").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = classes.join(links, "id", "left").join(group, "id", "left").select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component_id", "id").alias("c"))
    joined = rows.join(stored(result), "v", "left")
    component = F.coalesce("c", "vec_id")
    return joined.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors over the whole table of embeddings."""
    return near_embeddings(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
