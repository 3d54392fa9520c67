"""What several text operators share: stored intermediate tables, connected components, id-based folds."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILTER_BITS = 1 << 27


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share, as `spark.checkpoint.dir` names it.

    Only a session on one machine may go without the setting; it gets a temporary folder of its own.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="llm-tables-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """Write `df` once as a table in the shared folder and read it back.

    This cuts the lineage: later jobs read the files, also after executors are lost.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def possibly_in(rows: DataFrame, ids: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows whose id is among `ids`, and a few others: those whose hash falls on the same bit.

    A join after it then moves few of the other rows. However many ids there are, the bits take 16 MB at most.
    """
    slot = F.pmod(F.xxhash64(id_column), F.lit(FILTER_BITS))
    marked = ids.select(F.bitmap_bucket_number(slot).alias("_bucket"), F.bitmap_bit_position(slot).alias("_bit"))
    bits = marked.groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    place = F.bitmap_bit_position(slot)
    octet = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("_bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "_bucket")
    return found.where(F.floor(octet / F.pow(F.lit(2), place % 8)) % 2 == 1).select(rows.columns)


def fold_of(id_column: str, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo `folds`."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as edges (a, b) of longs.

    Returns (id, component_id) for every vertex that is not the smallest of its component; the smallest
    one names the component. Large-star and small-star rounds halve the distance to it, and each
    round only joins edges with one minimum per vertex, so no component is gathered in one task.
    """
    larger, smaller = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    stars = stored(edges.where("a != b").select(larger, smaller).distinct())
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return stars.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
        seen = state
        both = stars.union(stars.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        stars = stored(small.select("e.u", F.col("e.m").alias("v")).where("u != v").distinct())
