"""Keep the monthly panel, each game's latest values and the recommendation list current while listing
rows land, however late they arrive.

One Structured Streaming query reads landed listing files. Each micro-batch

1. appends its lines to a log under a shared folder, by year;
2. finds the (Game, ds) rows they belong to, takes the earlier lines of just these rows out of the log and
   collapses all of them like the batch panel. Copies of a line have the same game and month, so a re-delivered
   line meets its first copy there, however many batches lie between;
3. upserts the collapsed rows into merge-on-read stores.

Log and stores have one directory per batch id. A batch replayed after a failure overwrites its own directories,
so a restart neither loses nor double-counts rows. Reading a store keeps the newest version of each key. No state is
held in memory between batches, so the log may be far larger than that.

Progress (the processed files) lives in the checkpoint folder, so a stopped query resumes where it
left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..session import batch_limit, read_or_empty
from ..functions.exprs import present_key
from ..operators.panel import build_monthly_panel
from ..operators.recommend import default_recommendations
from ..schema import DATE, KEY, METRICS

LINES = "lines"
PANEL = "panel"
LATEST = "latest_values"
RECOMMENDATIONS = "recommendations"

_LINE_COLUMNS = (KEY, "Year", "Month", "Rank", *METRICS, "src_file", "src_line")


def changed_panel_rows(batch: DataFrame, store: str, batch_id: int, rank: bool = True) -> DataFrame:
    """Add a batch to the log of lines and return the panel rows it changes, made from all their lines so far."""
    spark, path = batch.sparkSession, f"{store}/{LINES}"
    known = present_key(F.col(KEY)) & F.col("Year").isNotNull() & F.col("Month").isNotNull()
    lines = batch.select(*_LINE_COLUMNS).where(known)
    lines.write.mode("overwrite").partitionBy("Year").parquet(f"{path}/batch={batch_id:010d}")

    log = spark.read.schema(StructType([*lines.schema, StructField("batch", LongType())])).parquet(path)
    new, earlier = log.where(F.col("batch") == batch_id), log.where(F.col("batch") < batch_id)
    years = [r["Year"] for r in new.select("Year").distinct().collect()]
    months = new.select(KEY, "Year", "Month").distinct()
    earlier = earlier.where(F.col("Year").isin(years)).join(months, [KEY, "Year", "Month"], "left_semi")
    return build_monthly_panel(new.unionByName(earlier), rank=rank)


def _write_batch(df: DataFrame, store: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{store}/{name}/batch={batch_id:010d}")


def read_store(spark: SparkSession, store: str, name: str, keys: list[str], schema: str) -> DataFrame:
    """The newest version of every key of a merge-on-read store (empty with ``schema`` before any batch)."""
    path = f"{store}/{name}"
    log = read_or_empty(spark, path, f"{schema}, batch int")
    cols = [c for c in log.columns if c not in keys and c != "batch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("r"))
    return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])


PANEL_SCHEMA = (
    "Game string, ds date, Year int, Month int, Rank int, Avg_viewers double, Peak_viewers double, "
    "Avg_viewer_ratio double, Hours_watched double, Hours_streamed double"
)
LATEST_SCHEMA = (
    "Game string, last_ds date, Avg_viewers double, Peak_viewers double, Avg_viewer_ratio double, "
    "Hours_watched double, Hours_streamed double"
)
RECOMMENDATION_SCHEMA = "Game string, Score double, Explanation string, Category string, position int"


def read_panel(spark: SparkSession, store: str) -> DataFrame:
    return read_store(spark, store, PANEL, [KEY, DATE], PANEL_SCHEMA)


def read_latest_values(spark: SparkSession, store: str) -> DataFrame:
    """Per game, the changed panel row with the latest month, newest version first."""
    path = f"{store}/{LATEST}"
    log = read_or_empty(spark, path, f"{LATEST_SCHEMA}, batch int")
    cols = ["last_ds", *METRICS]
    latest = log.groupBy(KEY).agg(F.max_by(F.struct(*cols), F.struct(F.col("last_ds"), F.col("batch"))).alias("r"))
    return latest.select(KEY, *[F.col(f"r.{c}").alias(c) for c in cols])


def read_recommendations(spark: SparkSession, store: str) -> DataFrame:
    """The list written by the newest batch."""
    path = f"{store}/{RECOMMENDATIONS}"
    log = read_or_empty(spark, path, f"{RECOMMENDATION_SCHEMA}, batch int")
    newest = log.agg(F.max("batch").alias("batch"))
    return log.join(F.broadcast(newest), "batch").drop("batch")


def _upsert(store: str, outputs: tuple[str, ...], recommend_fn):
    def run(batch: DataFrame, batch_id: int) -> None:
        keeps_panel = PANEL in outputs or RECOMMENDATIONS in outputs
        rows = changed_panel_rows(batch, store, batch_id, rank=keeps_panel).persist()
        if keeps_panel:
            _write_batch(rows, store, PANEL, batch_id)
        if LATEST in outputs:
            best = rows.groupBy(KEY).agg(F.max_by(F.struct(DATE, *METRICS), F.col(DATE)).alias("r"))
            latest = best.select(KEY, F.col(f"r.{DATE}").alias("last_ds"), *[F.col(f"r.{m}").alias(m) for m in METRICS])
            _write_batch(latest, store, LATEST, batch_id)
        if RECOMMENDATIONS in outputs:
            spark = batch.sparkSession
            recs = recommend_fn(read_panel(spark, store))
            _write_batch(recs, store, RECOMMENDATIONS, batch_id)
        rows.unpersist()

    return run


def run_listing_stream(
    spark: SparkSession,
    landing: str,
    schema,
    store: str,
    checkpoint: str,
    outputs: tuple[str, ...] = (PANEL,),
    max_files_per_trigger: int | None = None,
    recommend_fn=default_recommendations,
):
    """Process every listing file landed so far (in landing order), then stop.

    Re-running with the same checkpoint continues after the last processed file.
    """
    rows = spark.readStream.schema(schema).options(**batch_limit(max_files_per_trigger)).parquet(landing)
    q = (
        rows.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert(store, outputs, recommend_fn))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q
