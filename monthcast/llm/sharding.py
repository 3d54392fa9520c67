"""Shards of bounded size by extendible hashing.

Rows are dealt by the leading bits of a hash of their key. The directory starts with one bucket. Only a bucket over
the byte limit is split, on one more bit, until each fits. Everything is a DataFrame operation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthcast.llm.common import stored

SHARD_BYTES = 64 << 20
HASH_BITS = 64
LOOKAHEAD_BITS = 6


def leading_bits(bits: int) -> Column:
    return F.shiftrightunsigned("_hash", HASH_BITS - bits) if bits else F.lit(0).cast("long")


def directory(rows: DataFrame, limit: int, known_bits: int, leaf_bits: int) -> DataFrame:
    """(_leaf, _depth, _shard_bytes) of each run of hashes that share `leaf_bits` leading bits.

    `_depth` is the number of bits at which the bucket around the leaf first fits the limit or holds a
    single row; null if it is still too large at `leaf_bits`. Sizes are summed once per leaf, and the buckets above
    are sums of those few rows.
    """
    leaves = rows.groupBy(leading_bits(leaf_bits).alias("_leaf")).agg(F.sum("_bytes").alias("b"), F.count("*").alias("n"))
    leaves = stored(leaves)
    at = leaves.select("_leaf", "b", "n", F.explode(F.sequence(F.lit(known_bits), F.lit(leaf_bits))).alias("d"))
    at = at.withColumn("p", F.expr(f"CASE WHEN d = 0 THEN 0 ELSE shiftrightunsigned(_leaf, {leaf_bits} - d) END"))
    fits = at.groupBy("d", "p").agg(F.sum("b").alias("size"), F.sum("n").alias("rows")).where((F.col("size") <= limit) | (F.col("rows") == 1))
    first = at.join(fits, ["d", "p"]).groupBy("_leaf").agg(F.min(F.struct("d", "size")).alias("f"))
    return stored(leaves.select("_leaf").join(first, "_leaf", "left").select("_leaf", F.col("f.d").alias("_depth"), F.col("f.size").alias("_shard_bytes")))


def overflow_pages(rows: DataFrame, limit: int) -> DataFrame:
    """Pages for rows whose hashes are equal in all bits, as copies of one row are, and exceed the limit together.

    A row's page follows from the bytes before it: within its part of the table by a window, and before
    that part by the parts' sums, so a hash that many rows share is never gathered in one task.
    """
    rows = stored(rows.withColumn("_row", F.monotonically_increasing_id())).withColumn("_part", F.shiftright("_row", 33))
    parts = rows.groupBy("_hash", "_part").agg(F.sum("_bytes").alias("s"), F.max("_bytes").alias("m"))
    earlier = Window.partitionBy("_hash").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.select("_hash", "_part", F.coalesce(F.sum("s").over(earlier), F.lit(0)).alias("_before"), F.max("m").over(Window.partitionBy("_hash")).alias("_most")))
    own = Window.partitionBy("_hash", "_part").orderBy("_row")
    start = F.col("_before") + F.sum("_bytes").over(own) - F.col("_bytes")
    paged = rows.join(parts, ["_hash", "_part"]).withColumn("_page", F.floor(start / F.greatest(F.lit(limit + 1) - F.col("_most"), F.lit(1))))
    sizes = paged.groupBy("_hash", "_page").agg(F.sum("_bytes").alias("_shard_bytes"))
    return paged.join(stored(sizes), ["_hash", "_page"]).drop("_row", "_part", "_before", "_most")


def shard(df: DataFrame, key: list[str], size: Column, limit: int = SHARD_BYTES) -> DataFrame:
    """`df` with the columns shard (text), shard_depth (bits used) and shard_bytes.

    `size` gives a row's bytes; null counts as 0. A shard exceeds `limit` only if it holds a single row.
    Rows equal in `key` share a hash; if they exceed the limit together they are dealt over numbered pages. Columns of `df`
    whose names start with an underscore pass through unchanged unless they are named like the working columns here.
    """
    columns = df.columns
    rows = df.withColumns({"_hash": F.xxhash64(*key), "_bytes": F.coalesce(size, F.lit(0)).cast("long")})
    total = rows.agg(F.sum("_bytes")).first()[0] or 0
    known, done = 0, []
    leaf = min(HASH_BITS, math.ceil(math.log2(max(total / limit, 1))) + LOOKAHEAD_BITS)
    while True:
        found = directory(rows, limit, known, leaf)
        open_leaves = found.where("_depth IS NULL").count()
        placed = rows.withColumn("_leaf", leading_bits(leaf)).join(found, "_leaf")
        done.append(placed.where("_depth IS NOT NULL").withColumn("_page", F.lit(None).cast("long")))
        if not open_leaves:
            break
        rows = placed.where("_depth IS NULL").drop("_leaf", "_depth", "_shard_bytes")
        if leaf == HASH_BITS:
            done.append(overflow_pages(rows, limit).withColumn("_depth", F.lit(HASH_BITS)))
            break
        known, leaf = leaf, min(HASH_BITS, leaf + 2 * LOOKAHEAD_BITS)
    name = F.concat(F.lit("h"), F.expr(f"substr(lpad(bin(_hash), {HASH_BITS}, '0'), 1, _depth)"), F.coalesce(F.concat(F.lit("-"), F.col("_page").cast("string")), F.lit("")))
    out = [d.select(*columns, name.alias("shard"), F.col("_depth").alias("shard_depth"), F.col("_shard_bytes").alias("shard_bytes")) for d in done]
    for more in out[1:]:
        out[0] = out[0].union(more)
    return out[0]


def write_shards(df: DataFrame, path: str, key: list[str], size: Column, limit: int = SHARD_BYTES) -> None:
    """Write `df` as one Parquet folder per shard."""
    shard(df, key, size, limit).drop("shard_depth", "shard_bytes").repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document, by its text's bytes and a hash of its id."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return shard(stored(docs), ["doc_id"], F.col("n_bytes"))
