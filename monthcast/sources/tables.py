"""Readers for the listing tables. Every job takes the folder that holds them as an argument."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def listing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed monthly listing rows (game_stats_raw)."""
    return read_table(spark, root, "game_stats_raw")


def export_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw CSV export files, one row per file (stats_exports)."""
    return read_table(spark, root, "stats_exports")


def saved_runs(spark: SparkSession, root: str) -> DataFrame:
    """Saved dashboard settings (forecast_runs)."""
    return read_table(spark, root, "forecast_runs")


def lookups(spark: SparkSession, root: str) -> DataFrame:
    """Requests for one game's history and forecast (game_lookups)."""
    return read_table(spark, root, "game_lookups")
