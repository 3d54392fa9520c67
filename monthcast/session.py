"""Session helpers: the settings the jobs expect and a reliable way to reuse an intermediate result."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES = 1 << 30

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "monthcast", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, whose Python workers import it."""
    package = Path(__file__).resolve().parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='monthcast-')}/monthcast", "zip", package.parent, package.name)
    spark.sparkContext.addPyFile(archive)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing was written there yet. Any other error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def batch_limit(max_files: int | None) -> dict[str, str]:
    """File stream options for how much a micro-batch takes: ``max_files``, or as many files as BATCH_BYTES hold.

    A batch has a fixed cost (jobs, state commits, output folders), so a backlog of small files is taken in a few batches.
    """
    return {"maxBytesPerTrigger": str(BATCH_BYTES)} if max_files is None else {"maxFilesPerTrigger": str(max_files)}


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        spark.sparkContext.setCheckpointDir(d)
        return spark.sparkContext.getCheckpointDir()
    return None


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share. Only a session on one machine may go without the setting."""
    folder = checkpoint_dir(spark)
    if not folder:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="monthcast-tables-")
    return folder.rstrip("/")


def reuse(df: DataFrame) -> DataFrame:
    """Mark a result that several branches of one plan read, so it is computed once.

    With a shared checkpoint folder the lineage is cut by a reliable checkpoint, which survives lost
    executors; otherwise the rows are persisted (memory, then disk) and recomputed from lineage if lost.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
