"""A backlog of landed files is taken in few batches."""

import datetime as dt
import os

from monthcast.operators import panel
from monthcast.streaming import listings


def test_late_and_repeated_lines_meet_earlier_ones(spark, tmp_path):
    """Lines of one month and copies of a line arrive in different batches, and nothing is held in memory between these."""
    schema = (
        "Game string, Year int, Month int, Rank int, Avg_viewers double, Peak_viewers double, Avg_viewer_ratio double, "
        "Hours_watched double, Hours_streamed double, src_file string, src_line bigint, loaded_at timestamp_ntz"
    )
    # made up for the test: (file, line, game, year, month, rank, viewers)
    batches = [
        [("b", 1, "Zed", 2024, 1, 7, 10.0), ("b", 2, "Yak", 2024, 1, 3, 5.0), ("b", 3, None, 2024, 1, 3, 5.0)],
        [("c", 1, "Zed", 2024, 2, 8, 30.0), ("b", 1, "Zed", 2024, 1, 7, 10.0)],
        [("a", 1, "Zed", 2024, 1, 9, 40.0), ("b", 2, "Yak", 2024, 1, 3, 5.0), ("c", 2, "Yak", 2023, 12, None, None)],
    ]
    landing, landed = tmp_path / "landing", []
    landing.mkdir()
    for k, lines in enumerate(batches):
        rows = [(g, y, m, r, v, None, None, None, v, f, i, dt.datetime(2024, 3, 1 + k)) for f, i, g, y, m, r, v in lines]
        landed.append(spark.createDataFrame(rows, schema))
        landed[-1].coalesce(1).write.parquet(str(tmp_path / f"out-{k}"))
        (part,) = (tmp_path / f"out-{k}").glob("*.parquet")
        part.rename(landing / f"{k}.parquet")
        os.utime(landing / f"{k}.parquet", (1_000_000_000 + k, 1_000_000_000 + k))
    outputs = (listings.PANEL, listings.LATEST)
    q = listings.run_listing_stream(spark, str(landing), landed[0].schema, str(tmp_path / "store"), str(tmp_path / "checkpoint"), outputs, 1)
    assert len(q.recentProgress) >= 3 and not any(p["stateOperators"] for p in q.recentProgress)
    want = panel.build_monthly_panel(landed[0].union(landed[1]).union(landed[2]))
    got = listings.read_panel(spark, str(tmp_path / "store")).select(want.columns)
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
    assert got.where("Game = 'Zed' AND Month = 1").first()["Avg_viewers"] == 25.0
    latest = listings.read_latest_values(spark, str(tmp_path / "store"))
    assert sorted(latest.collect(), key=repr) == sorted(panel.latest_values(want).select(latest.columns).collect(), key=repr)
