import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    s = (
        SparkSession.builder.master("local[*]")
        .appName("monthcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="monthcast-ckpt-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.skip("TEST_DATA_DIR is not set")
    return d


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df_rows, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df_rows), key=repr)


def assert_same_rows(spark_df, duck_rows, columns=None):
    """Same multiset of rows, doubles compared after rounding to 6 decimals."""
    from collections import Counter

    columns = columns or spark_df.columns
    got = Counter(tuple(_norm(r[c]) for c in columns) for r in spark_df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in duck_rows)
    assert sum(got.values()) == sum(want.values())
    only_got, only_want = got - want, want - got
    assert not only_got and not only_want, (list(only_got)[:3], list(only_want)[:3])


def duck_connect(folder):
    import duckdb

    c = duckdb.connect()
    for f in Path(folder).glob("*.parquet"):
        c.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return c
