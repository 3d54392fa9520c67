"""The monthly run over stored tables: the same result in one or several deliveries, and nothing new from a repeated one."""

import datetime as dt

import pytest
from conftest import rows_of

from monthcast.plans import refresh as M

HEADER = "Game,Year,Month,Rank,Avg_viewers,Hours_watched\n"
TABLES = ("listings", "quarantine", "files", "panel", "forecasts", "recommendations")


@pytest.fixture
def tables(spark, tmp_path):
    """Made-up listings and exports; both files report Alpha's May, and one line has no valid month."""
    t = dt.datetime(2025, 6, 1)
    lines = [("Alpha", 2025, 4, 100.0), ("Alpha", 2025, 5, 110.0), ("alpha ", 2025, 5, 9.0), ("Beta", 2025, 4, 50.0), ("Beta", 2025, 5, 70.0)]
    raw = [(g, y, m, 1, v, None, None, v, None, "old.csv", i, t) for i, (g, y, m, v) in enumerate(lines, 2)]
    schema = ("Game string, Year int, Month int, Rank int, Avg_viewers double, Peak_viewers double, Avg_viewer_ratio double, "
              "Hours_watched double, Hours_streamed double, src_file string, src_line bigint, loaded_at timestamp_ntz")
    spark.createDataFrame(raw, schema).write.parquet(f"{tmp_path}/game_stats_raw.parquet")
    files = [
        ("a.csv", HEADER + "Alpha,2025,5,1,200,1\nBeta,2025,13,1,1,1\n"),
        ("b.csv", HEADER + "Alpha,2025,5,2,400,3\nBeta,2025,6,1,90,1\n"),
    ]
    rows = [(p, t, len(c), bytearray(c, "utf-8")) for p, c in files]
    spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, length bigint, content binary").write.parquet(f"{tmp_path}/stats_exports.parquet")
    return str(tmp_path)


def contents(spark, store, name):
    df = M.stored_table(spark, store, name)
    return rows_of(df.collect(), sorted(df.columns))


def started(spark, tables, name):
    M.start_store(spark, f"{tables}/{name}", f"{tables}/game_stats_raw.parquet")
    return f"{tables}/{name}"


def test_two_deliveries_equal_one_and_a_repeated_one_changes_nothing(spark, tables):
    files = spark.read.parquet(f"{tables}/stats_exports.parquet")
    once, twice = started(spark, tables, "once"), started(spark, tables, "twice")
    picks = M.refresh(spark, once, files).collect()
    M.refresh(spark, twice, files.where("path = 'a.csv'"))
    M.refresh(spark, twice, files)
    first = {name: contents(spark, once, name) for name in TABLES}
    assert first == {name: contents(spark, twice, name) for name in TABLES}
    assert M.refresh(spark, once, files).collect() == picks
    assert first == {name: contents(spark, once, name) for name in TABLES}
    assert [len(first[name]) for name in ("listings", "quarantine", "files")] == [8, 1, 2]
