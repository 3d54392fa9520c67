"""The month's run over stored tables: take in new export files and bring everything built on them up to date.

A store is a folder with one subfolder per run and a log that names the tables each run wrote. `listings`, `quarantine` and
`files` grow by every run; of `panel`, `forecasts` and `recommendations` the newest run's table is valid. A run writes
its tables first and then adds its log entries in one write, so readers see all of its tables or none, and a run that
failed can simply be repeated. One run at a time may write to a store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import month_start
from ..operators import panel as P
from ..operators.forecast import forecast_histories
from ..operators.recommend import default_recommendations
from ..operators.upsert import export_panel, upsert_panel
from ..schema import DATE, KEY, METRICS
from ..session import read_or_empty, reuse, shared_folder
from ..sources import exports as E
from ..sources import tables as T

GROWING = ("listings", "quarantine", "files")


def _entries(spark: SparkSession, store: str) -> list:
    """The log, oldest first: one row per run and table."""
    return read_or_empty(spark, f"{store}/log", "run int, name string, path string").orderBy("run", "name").collect()


def stored_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A table of the store as the last finished run left it."""
    paths = [e["path"] for e in _entries(spark, store) if e["name"] == name]
    if not paths:
        raise LookupError(f"no run has written {name!r} in {store}")
    paths = paths if name in GROWING else paths[-1:]
    return spark.read.schema(spark.read.parquet(paths[0]).schema).parquet(*paths)


def _finish_run(spark: SparkSession, store: str, paths: dict[str, str]) -> None:
    run = max((e["run"] for e in _entries(spark, store)), default=-1) + 1
    rows = [(run, name, path) for name, path in paths.items()]
    spark.createDataFrame(rows, "run int, name string, path string").coalesce(1).write.mode("append").parquet(f"{store}/log")


def _write(df: DataFrame, path: str) -> str:
    df.write.parquet(path)
    return path


def start_store(spark: SparkSession, store: str, listings: str) -> None:
    """Begin a store with the listing table at ``listings``, which stays where it is, and the panel built from it."""
    panel = P.build_monthly_panel(spark.read.parquet(listings)).withColumn("origin", F.lit("raw"))
    _finish_run(spark, store, {"listings": listings, "panel": _write(panel, f"{store}/run-{uuid.uuid4().hex}/panel")})


def refresh(spark: SparkSession, store: str, files: DataFrame) -> DataFrame:
    """Take in the export files that the store does not know yet; returns the recommendation list.

    Only months that the new files touch are merged again, from the lines of all files taken in so far. Files are known
    by their path. Without new files nothing is written.
    """
    entries = _entries(spark, store)
    of = lambda name: [e["path"] for e in entries if e["name"] == name]
    new = files.join(stored_table(spark, store, "files"), "path", "left_anti") if of("files") else files
    if of("recommendations") and new.isEmpty():
        return stored_table(spark, store, "recommendations")

    folder = f"{store}/run-{uuid.uuid4().hex}"
    checked = reuse(E.validated(new))
    paths = {
        "listings": _write(E.typed_rows(checked), f"{folder}/listings"),
        "quarantine": _write(E.quarantine(checked), f"{folder}/quarantine"),
        "files": _write(new.select("path"), f"{folder}/files"),
    }
    month = month_start(F.col("Year"), F.col("Month"))
    rows = spark.read.parquet(paths["listings"])
    exported = rows.unionByName(spark.read.parquet(*of("listings")[1:])) if of("files") else rows
    touched = rows.select(KEY, month.alias(DATE)).distinct()
    update = export_panel(exported.withColumn(DATE, month).join(touched, [KEY, DATE], "left_semi"))
    merged = upsert_panel(stored_table(spark, store, "panel"), update)
    paths["panel"] = _write(merged, f"{folder}/panel")

    panel = spark.read.parquet(paths["panel"])
    forecasts = forecast_histories(P.game_histories(panel), list(METRICS), "moving_average")
    paths["forecasts"] = _write(forecasts, f"{folder}/forecasts")
    paths["recommendations"] = _write(default_recommendations(panel), f"{folder}/recommendations")
    _finish_run(spark, store, paths)
    return stored_table(spark, store, "recommendations")


def monthly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The recommendation list after all export files are taken into a new store, kept in the shared folder."""
    store = f"{shared_folder(spark)}/store-{uuid.uuid4().hex}"
    start_store(spark, store, T.table_path(root, "game_stats_raw"))
    return refresh(spark, store, T.export_files(spark, root))
