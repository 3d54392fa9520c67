"""Spellings, emerging games, forecast ranges and name suggestions against plain recomputations."""

import datetime as dt
import random

import numpy as np
import pytest

from monthcast.operators import panel as P, series as S
from monthcast.operators.emerging import emerging_games
from monthcast.operators.forecast import forecast_ranges
from monthcast.plans import queries as Q


def months_apart(later, earlier):
    return (later.year - earlier.year) * 12 + later.month - earlier.month


def plain_emerging(rows):
    """rows: (game, month, value)."""
    first, last = min(r[1] for r in rows), max(r[1] for r in rows)
    start = {}
    for game, month, _ in rows:
        start[game] = min(start.get(game, month), month)
    at_age = {(g, months_apart(m, start[g])): v for g, m, v in rows if start[g] > first and v is not None}
    out = []
    for game, month, value in rows:
        age = months_apart(last, start[game])
        if month == last and value is not None and start[game] > first and age < 12:
            peers = [v for (g, a), v in at_age.items() if a == age and g != game]
            out.append([game, start[game], age, value, len(peers), sum(v < value for v in peers) / len(peers) if peers else None])
    out.sort(key=lambda r: (r[5] is None, -(r[5] or 0), -r[3], r[0]))
    return [(*r, place) for place, r in enumerate(out, 1)]


def test_emerging_games_equal_a_plain_count(spark):
    draw = random.Random(4)
    rows = [("Old", dt.date(2022, 1, 1), 5.0), ("Lonely", dt.date(2024, 11, 1), None), ("Lonely", dt.date(2024, 12, 1), 3.0)]
    for k in range(150):
        begin, length = draw.randrange(1, 36), draw.randrange(1, 20)
        for m in range(begin, min(begin + length, 36)):
            if m == begin or draw.random() < 0.9:
                rows.append((f"G{k}", dt.date(2022 + m // 12, m % 12 + 1, 1), draw.choice([None, 0.0, 7.0, float(draw.randrange(1000))])))
    got = emerging_games(spark.createDataFrame(rows, "Game string, ds date, Avg_viewers double"))
    want = plain_emerging(rows)
    assert len(want) > 20
    assert [tuple(r) for r in got.orderBy("place").collect()] == [pytest.approx(w) if w[5] is None else w for w in want]


def test_ranges_equal_quantiles_of_past_errors(spark):
    draw = np.random.default_rng(3)
    series = {f"G{n}": draw.normal(size=n).round(2).tolist() for n in (0, 1, 2, 3, 4, 7, 30)}
    table = spark.createDataFrame([(g, "m", len(y), y) for g, y in series.items()], "Game string, metric string, n int, ys array<double>")
    got = {r.Game: r for r in forecast_ranges(table).collect()}
    for game, y in series.items():
        errors = [y[i] - np.mean(y[max(i - 3, 0) : i]) for i in range(1, len(y))]
        pred = np.mean(y[-3:]) if y else None
        want = [pred + np.quantile(errors, q) for q in (0.1, 0.9)] if errors else [None, None]
        assert [got[game].pred, got[game].low, got[game].high] == [None if w is None else pytest.approx(w) for w in (pred, *want)]
        assert got[game].errors == len(errors)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_backtest_of_one_step_and_an_earlier_cutoff(spark, data_dir):
    root = f"{data_dir}/odd"
    panel = Q.build_monthly_panel(spark, root)
    early = S.series_table(P.game_histories(P.restrict_to_cutoff(panel, "2024-12-01")), ["Avg_viewers"]).collect()
    want = {r.Game: np.mean(r.ys[-3:]) if r.ys else None for r in early}
    got = {r.Game: r.Avg_viewers_pred for r in Q.forecast_as_of_cutoff(spark, root).collect()}
    assert got == {g: None if v is None else pytest.approx(v) for g, v in want.items()}
