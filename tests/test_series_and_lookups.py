"""Series features, requests for single games and saved settings, against rows worked out by hand."""

import datetime as dt

import pytest

from monthcast.operators import panel as P, series as S
from monthcast.operators.forecast import clamp_nonnegative, eligibility, forecast_by_name, model_code
from monthcast.plans import queries as Q
from monthcast.schema import METRICS
from pyspark.sql import functions as F

RAW = (
    "Game string, Year int, Month int, Rank int, Avg_viewers double, Peak_viewers double, Avg_viewer_ratio double, "
    "Hours_watched double, Hours_streamed double, src_file string, src_line bigint, loaded_at timestamp"
)
RUNS = (
    "run_id bigint, saved_at timestamp, model string, targets array<string>, weights struct<Avg_viewers:double, Peak_viewers:double, "
    "Avg_viewer_ratio:double, Hours_watched:double, Hours_streamed:double, competition:double>, top_n int, random_n int, "
    "sel_month string, sel_year string"
)
LOOKUPS = "lookup_id bigint, session_id string, run_id bigint, Game string, requested_at timestamp"
NOW = dt.datetime(2024, 6, 1)


def month(text):
    return dt.date.fromisoformat(f"{text}-01")


# Made-up months of Avg_viewers. Wave has ten values and skips February, Flat is constant, Short and Once are short.
VALUES = {
    "Wave": dict(zip(["2023-09", "2023-10", "2023-11", "2023-12", "2024-01", "2024-03", "2024-04", "2024-05", "2024-06", "2024-07"],
                     [10.0, 20.0, 30.0, 20.0, 10.0, 0.0, 10.0, 20.0, 40.0, 30.0])),
    "Flat": {f"2024-0{m}": 5.0 for m in range(1, 9)},
    "Short": {"2023-12": 1.0, "2024-02": 3.0},
    "Once": {"2024-02": 9.0},
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """A folder with small made-up tables."""
    folder = str(tmp_path_factory.mktemp("tables"))
    raw = [
        (game, int(d[:4]), int(d[5:]), 7, y, None, y / 10, None, None, "a.csv", 0, NOW) for game, months in VALUES.items() for d, y in months.items()
    ]
    raw = [r[:10] + (i,) + r[11:] for i, r in enumerate(raw)]
    weights = (0.5, None, None, None, 0.3, 0.2)
    runs = [
        (1, NOW, "Moving Average", ["Avg_viewer_ratio", "Avg_viewers", "Fame", None, "Avg_viewers"], None, 10, 5, "May", "2024"),
        (2, NOW, "naive", ["Hours_streamed", "Avg_viewers"], weights, 0, 5, "May", "2024"),
        (3, NOW, None, [], (0.5, 0.0, 0.0, 0.0, 0.0, 0.49), 50, 0, "May", "2024"),
        (4, NOW, "Naive", ["Avg_viewers"], (0.5, 0.0, 0.0, 0.0, 0.0, 0.2), 51, 51, "May", "2024"),
    ]
    names = ["Wave", "Wave", "Wave", None, "wave", "Wave ", "Chess", "Once", "Short", "Short", "Flat"]
    run_ids = [None, 1, 3, 1, 1, 1, 1, None, 99, 2, 1]
    lookups = [(i, "s", run, name, NOW) for i, (name, run) in enumerate(zip(names, run_ids))]
    for name, rows, schema in (("game_stats_raw", raw, RAW), ("forecast_runs", runs, RUNS), ("game_lookups", lookups, LOOKUPS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_calendar_across_a_year_end_and_a_gap(spark, root):
    got = Q.calendar_regressors(spark, root).where("Game = 'Short' AND metric = 'Avg_viewers'").orderBy("ds")
    assert [tuple(r)[2:] for r in got.collect()] == [
        (month("2023-12"), 2023, 12, False), (month("2024-02"), 2024, 2, False), (month("2024-03"), 2024, 3, True),
    ]
    assert Q.calendar_regressors(spark, root).where("metric = 'Peak_viewers' OR Game = 'Once'").count() == 0


def test_next_month_after_the_last_value(spark, root):
    last = S.next_period(Q._series(spark, root)).where("metric IN ('Avg_viewers', 'Peak_viewers') AND Game = 'Wave'")
    assert rows(last, "metric", "last_ds", "next_ds") == [("Avg_viewers", month("2024-07"), month("2024-08")), ("Peak_viewers", None, None)]


def test_scaling_to_the_own_range(spark, root):
    got = Q.minmax_scale(spark, root).where("metric = 'Avg_viewers'").cache()
    wave = got.where("Game = 'Wave'").orderBy("ds").collect()
    assert [r.y_scaled for r in wave] == [0.25, 0.5, 0.75, 0.5, 0.25, 0.0, 0.25, 0.5, 1.0, 0.75]
    assert all((r.lo, r.hi) == (0.0, 40.0) and r.lo + r.y_scaled * (r.hi - r.lo) == r.y for r in wave)
    assert {(r.lo, r.hi, r.y_scaled) for r in got.where("Game = 'Flat'").collect()} == {(5.0, 5.0, 0.0)}


def test_windows_of_seven_with_the_next_value(spark, root):
    got = Q.lag_sequences(spark, root).where("metric = 'Avg_viewers'").cache()
    z = [0.25, 0.5, 0.75, 0.5, 0.25, 0.0, 0.25, 0.5, 1.0, 0.75]
    wave = got.where("Game = 'Wave'").orderBy("ds").collect()
    assert [(r.ds, r.x, r.label, r.is_input) for r in wave] == [
        (month("2024-05"), z[:7], 0.5, False), (month("2024-06"), z[1:8], 1.0, False), (month("2024-07"), z[2:9], 0.75, False),
        (month("2024-08"), z[3:], None, True),
    ]
    assert rows(got.where("Game = 'Flat'"), "ds", "label") == [(month("2024-08"), 0.0), (month("2024-09"), None)]
    assert got.where("Game = 'Short'").count() == 0


def test_the_last_fifth_is_held_out(spark, root):
    got = Q.chronological_split(spark, root).where("metric = 'Avg_viewers'")
    assert rows(got, "Game", "ds", "sample_no", "split") == [
        ("Flat", month("2024-08"), 1, "holdout"),
        ("Wave", month("2024-05"), 1, "train"), ("Wave", month("2024-06"), 2, "train"), ("Wave", month("2024-07"), 3, "holdout"),
    ]


def test_lengths_decide_which_models_can_forecast(spark, root):
    got = {(r.Game, r.metric): r for r in Q.forecast_eligibility(spark, root).collect()}
    ok = {m: [k[7:] for k, v in got[m].asDict().items() if v == "ok"] for m in got}
    assert ok["Wave", "Avg_viewers"] == ["naive", "moving_average", "arima", "lstm", "additive", "lgt"]
    assert ok["Short", "Avg_viewers"] == ["naive", "moving_average", "arima", "additive", "lgt"] and ok["Wave", "Peak_viewers"] == []
    assert got["Wave", "Peak_viewers"].next_ds is None and ("Once", "Avg_viewers") not in got


def test_only_viewer_and_hour_forecasts_are_clamped(spark):
    df = spark.createDataFrame([(-2.0,), (3.0,), (None,)], "p double")
    for metric in METRICS:
        want = [-2.0, 3.0, None] if metric == "Avg_viewer_ratio" else [0.0, 3.0, None]
        assert [r[0] for r in df.select(clamp_nonnegative(F.col("p"), metric)).collect()] == want


def test_unknown_model_names_mean_naive(spark, root):
    assert [model_code(n) for n in ("ARIMA", "arima", "Prophet", "Other", "", None)] == ["arima", "naive", "additive", "naive", "naive", "naive"]
    histories = P.game_histories(Q.build_monthly_panel(spark, root))
    want = [("Flat", 5.0), ("Short", 3.0), ("Wave", 30.0)]
    for name in ("moving average", "Oracle", None):
        assert rows(forecast_by_name(histories, name, ["Avg_viewers"]), "Game", "Avg_viewers_pred") == want
    assert rows(forecast_by_name(histories, "Moving Average", ["Avg_viewers"]), "Game", "Avg_viewers_pred")[1] == ("Short", 2.0)
    assert Q.forecast_by_model_name(spark, root).columns == ["Game", "Avg_viewers_pred", "Hours_streamed_pred"]


def test_history_requests(spark, root):
    got = Q.game_history_lookup(spark, root).cache()
    assert {r.lookup_id: r["count"] for r in got.groupBy("lookup_id").count().collect()} == {0: 10, 1: 10, 2: 10, 7: 1, 8: 2, 9: 2, 10: 8}
    assert rows(got.where("lookup_id = 8"), "Game", "ds", "Rank", "Avg_viewers", "Peak_viewers") == [
        ("Short", month("2023-12"), 7, 1.0, None), ("Short", month("2024-02"), 7, 3.0, None),
    ]


def test_one_game_requested_many_times(spark, root):
    histories = P.game_histories(Q.build_monthly_panel(spark, root))
    many = spark.range(3000).select(F.col("id").alias("lookup_id"), F.lit("Short").alias("Game"))
    got = P.history_lookup(many, histories)
    assert got.count() == 6000 and got.distinct().count() == 6000
