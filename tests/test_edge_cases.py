"""A small hand-computed listing table: duplicates, gaps, stale and single-month games, null tails,
zero division and the competition boundary."""

import datetime as dt

import pytest
from monthcast.operators import panel as P
from monthcast.operators.forecast import forecast_histories

# Made-up listing lines; their order is the file order that decides Rank.
LINES = [
    ("Alpha", 2024, 1, 3, 100.0, 50000.0), ("Alpha", 2024, 2, 3, 110.0, 50000.0),
    ("Alpha", 2024, 3, 3, 120.0, 50000.0), ("Alpha", 2024, 4, 3, 130.0, 50000.0),
    ("Beta", 2024, 3, 9, 200.0, 100000.0), ("Beta", 2024, 3, 5, 300.0, 100000.0),
    ("Beta", 2024, 4, 2, 150.0, 100000.0),
    ("Gap", 2023, 10, 7, 10.0, 1000.0), ("Gap", 2024, 1, 7, 20.0, 1000.0), ("Gap", 2024, 4, 7, 60.0, 1000.0),
    ("Stale", 2023, 1, 1, 400.0, 2000.0), ("Stale", 2023, 2, 1, 500.0, 2000.0),
    ("Solo", 2024, 4, 1, 999.0, 500.0),
    ("Zero", 2024, 3, 8, 8.0, 0.0), ("Zero", 2024, 4, 8, 0.0, 0.0),
    ("NullTail", 2024, 3, 6, 40.0, 3000.0), ("NullTail", 2024, 4, 6, None, 3000.0),
    ("Empty", 2024, 3, 4, None, 4000.0), ("Empty", 2024, 4, 4, None, 4000.0),
    (None, 2024, 5, 1, 7.0, 7.0),
]
SCHEMA = (
    "Game string, Year int, Month int, Rank int, Avg_viewers double, Peak_viewers double, Avg_viewer_ratio double, "
    "Hours_watched double, Hours_streamed double, src_file string, src_line bigint, loaded_at timestamp_ntz"
)
TARGETS = ["Avg_viewers", "Hours_streamed"]
WEIGHTS = {"Avg_viewers": 0.9, "Hours_streamed": 0.0, "competition": 0.1}


@pytest.fixture(scope="module")
def raw(spark):
    t = dt.datetime(2024, 6, 1)
    rows = [(g, y, m, r, av, None, None, None, hs, "f.csv", i + 2, t) for i, (g, y, m, r, av, hs) in enumerate(LINES)]
    rows.append(rows[4])  # a re-delivered copy of Beta's first March line
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def histories(raw):
    return P.game_histories(P.build_monthly_panel(raw))


def test_panel_shape(raw, histories):
    panel = P.build_monthly_panel(raw)
    assert panel.count() == 18
    assert panel.select("Game").distinct().count() == 8
    beta = panel.where("Game = 'Beta' AND Month = 3").first()
    assert beta["Avg_viewers"] == 250.0 and beta["Rank"] == 9
    assert P.regularize_monthly(histories).count() == 22


def test_moving_average_and_naive(histories):
    ma = {r["Game"]: r["Avg_viewers_pred"] for r in forecast_histories(histories, TARGETS, "moving_average").collect()}
    assert ma == {"Stale": 450, "Beta": 200, "Alpha": 120, "NullTail": 40, "Gap": 30, "Zero": 4, "Empty": None}
    nv = {r["Game"]: r["Avg_viewers_pred"] for r in forecast_histories(histories, TARGETS, "naive").collect()}
    assert nv == {"Stale": 500, "Beta": 150, "Alpha": 130, "NullTail": 40, "Gap": 60, "Zero": 0, "Empty": None}
