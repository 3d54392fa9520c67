"""End-to-end jobs over a folder of listing tables. Each takes (spark, tables_folder) and returns a
DataFrame; ``monthcast.plans.jobs`` writes any of them as a table.

The dashboard's defaults: moving-average forecasts of Avg_viewers, weights Avg_viewers 0.4 and
competition 0.1, 10 top picks and 5 explore picks drawn with seed 42.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import month_label
from ..operators import diagnostics, panel as P, ranking, series as S
from ..operators.forecast import eligibility, forecast_by_name, forecast_histories, forecast_ranges as ranges_of
from ..operators.history import panel_history as states_of
from ..schema import (
    DATE, DEFAULT_RANDOM_N, DEFAULT_SEED, DEFAULT_TOP_N, DEFAULT_WEIGHTS, KEY, METRICS, MODEL_CODES, MODEL_NAMES, pred_col,
)
from ..session import reuse
from ..sources import tables as T


def _panel(spark: SparkSession, root: str) -> DataFrame:
    return P.build_monthly_panel(T.listing_rows(spark, root))


def _histories(spark: SparkSession, root: str, metrics=METRICS, rank: bool = False) -> DataFrame:
    return P.game_histories(P.build_monthly_panel(T.listing_rows(spark, root), metrics=metrics, rank=rank))


def _series(spark: SparkSession, root: str) -> DataFrame:
    return S.series_table(_histories(spark, root))


# Panel and per-game views ----------------------------------------------------------------------------


def build_monthly_panel(spark: SparkSession, root: str) -> DataFrame:
    """One row per (Game, month) of the raw listings: means of the metrics, first Year/Month/Rank."""
    return _panel(spark, root)


def panel_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state each (Game, month) of the panel went through as listing lines landed."""
    return states_of(T.listing_rows(spark, root))


def distinct_entities(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty game name of the raw listings: the choices of the game selector."""
    return P.distinct_entities(T.listing_rows(spark, root))


def forecast_horizon(spark: SparkSession, root: str) -> DataFrame:
    """The panel's latest month, the month being forecast, and its label."""
    return P.forecast_horizon(_panel(spark, root))


def latest_values(spark: SparkSession, root: str) -> DataFrame:
    """Each game's metric values in its own latest panel month."""
    return P.latest_values(_panel(spark, root))


def regularize_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Every game on a complete monthly grid from its first to its last month."""
    return P.regularize_monthly(_histories(spark, root, rank=True))


def monthly_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Per game: history span and months missing inside it."""
    return P.monthly_gap_report(_histories(spark, root, metrics=()))


def stale_games(spark: SparkSession, root: str) -> DataFrame:
    """Eligible games whose data ended before the panel's latest month."""
    h = _histories(spark, root, metrics=())
    horizon = h.agg(F.max("last_ds").alias("last_ds"))
    return P.stale_games(h, horizon)


def game_history_lookup(spark: SparkSession, root: str) -> DataFrame:
    """All dashboard history requests answered in one job."""
    return P.history_lookup(T.lookups(spark, root), _histories(spark, root, rank=True))


# Series features -------------------------------------------------------------------------------------


def training_series(spark: SparkSession, root: str) -> DataFrame:
    return S.training_series(_series(spark, root))


def calendar_regressors(spark: SparkSession, root: str) -> DataFrame:
    return S.calendar_regressors(_series(spark, root))


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    return S.minmax_scale(_series(spark, root))


def lag_sequences(spark: SparkSession, root: str) -> DataFrame:
    return S.lag_sequences(_series(spark, root))


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    return S.chronological_split(_series(spark, root))


def seasonal_differences(spark: SparkSession, root: str) -> DataFrame:
    return S.seasonal_differences(_series(spark, root))


def forecast_eligibility(spark: SparkSession, root: str) -> DataFrame:
    return eligibility(_series(spark, root))


# Forecasts -------------------------------------------------------------------------------------------


def _forecast(spark: SparkSession, root: str, model: str, targets=METRICS) -> DataFrame:
    return forecast_histories(_histories(spark, root, targets), list(targets), model)


def forecast_naive(spark: SparkSession, root: str) -> DataFrame:
    return _forecast(spark, root, "naive")


def forecast_moving_average(spark: SparkSession, root: str) -> DataFrame:
    return _forecast(spark, root, "moving_average")


def forecast_arima(spark: SparkSession, root: str) -> DataFrame:
    return _forecast(spark, root, "arima")


def forecast_sarima(spark: SparkSession, root: str) -> DataFrame:
    return _forecast(spark, root, "sarima")


def forecast_sarimax(spark: SparkSession, root: str) -> DataFrame:
    return _forecast(spark, root, "sarimax")


def forecast_lstm(spark: SparkSession, root: str) -> DataFrame:
    return _forecast(spark, root, "lstm")


def forecast_additive(spark: SparkSession, root: str) -> DataFrame:
    return _forecast(spark, root, "additive")


def forecast_lgt(spark: SparkSession, root: str) -> DataFrame:
    return _forecast(spark, root, "lgt")


def forecast_by_model_name(spark: SparkSession, root: str, name: str | None = "moving average",
                           targets=("Hours_streamed", "Avg_viewers")) -> DataFrame:
    """The model named by the caller; unknown names (here a lower-case one) fall back to naive."""
    return forecast_by_name(_histories(spark, root, targets), name, list(targets))


def forecast_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Moving-average forecasts with the range that past errors of the same series suggest."""
    return ranges_of(_series(spark, root))


def forecast_as_of_cutoff(spark: SparkSession, root: str, cutoff: str = "2024-12-01") -> DataFrame:
    """Moving-average forecasts made from panel months up to ``cutoff`` only."""
    c = F.to_date(F.lit(cutoff))
    raw = T.listing_rows(spark, root)
    # Exact pre-filter that Parquet can use: a month after the cutoff can only come from such rows.
    raw = raw.where((F.col("Year") < F.year(c)) | ((F.col("Year") == F.year(c)) & (F.col("Month") <= F.month(c))))
    panel = P.restrict_to_cutoff(P.build_monthly_panel(raw, rank=False), cutoff)
    return forecast_histories(P.game_histories(panel), list(METRICS), "moving_average")


def forecast_status_arima(spark: SparkSession, root: str) -> DataFrame:
    """ARIMA forecasts as a long table with each series' forecast month, length and fit status."""
    from ..operators.forecast import forecast_long

    return forecast_long(_histories(spark, root), list(METRICS), "arima")


def arima_fit_parameters(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.arima_parameters(_series(spark, root), min_n=10)


def stationarity_report(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.stationarity(_series(spark, root), alpha=0.05)


# Scores and recommendations --------------------------------------------------------------------------


def _label(histories: DataFrame) -> DataFrame:
    nxt = F.add_months(F.max("last_ds"), 1)
    return histories.agg(month_label(nxt).alias("label"))


def rank_games_by_month(spark: SparkSession, root: str) -> DataFrame:
    """All games of each month by hours watched, with their share and how far they rose or fell."""
    return ranking.rank_by_month(P.build_monthly_panel(T.listing_rows(spark, root), metrics=["Hours_watched"], rank=False))


def _needed_models(runs: DataFrame) -> dict[str, list[str]]:
    """Which metrics each model must forecast for a set of resolved settings (a bounded, small table)."""
    pairs = runs.select("model_code", F.explode("targets_used").alias("m")).distinct().collect()
    needs: dict[str, set] = {}
    for r in pairs:
        needs.setdefault(r["model_code"], set()).add(r["m"])
    for code in runs.select("model_code").distinct().collect():
        needs.setdefault(code["model_code"], set())
    return {c: [m for m in METRICS if m in ms] for c, ms in needs.items()}


# Data quality ----------------------------------------------------------------------------------------


# Reference SQL (DuckDB, tables registered as views under their names) --------------------------------

_PANEL_CTE = """
lines AS (
    SELECT DISTINCT ON (src_file, src_line) *
    FROM game_stats_raw
    WHERE Game IS NOT NULL AND Game <> '' AND Year IS NOT NULL AND Month IS NOT NULL
),
panel AS (
    SELECT Game, make_date(Year, Month, 1) AS ds,
        CAST(first(Year ORDER BY src_file, src_line) FILTER (WHERE Year IS NOT NULL) AS INTEGER) AS Year,
        CAST(first(Month ORDER BY src_file, src_line) FILTER (WHERE Month IS NOT NULL) AS INTEGER) AS Month,
        CAST(first(Rank ORDER BY src_file, src_line) FILTER (WHERE Rank IS NOT NULL) AS INTEGER) AS Rank,
        avg(Avg_viewers) FILTER (WHERE NOT isnan(Avg_viewers)) AS Avg_viewers,
        avg(Peak_viewers) FILTER (WHERE NOT isnan(Peak_viewers)) AS Peak_viewers,
        avg(Avg_viewer_ratio) FILTER (WHERE NOT isnan(Avg_viewer_ratio)) AS Avg_viewer_ratio,
        avg(Hours_watched) FILTER (WHERE NOT isnan(Hours_watched)) AS Hours_watched,
        avg(Hours_streamed) FILTER (WHERE NOT isnan(Hours_streamed)) AS Hours_streamed
    FROM lines GROUP BY 1, 2
)"""

MONTHLY_PANEL_SQL = f"WITH {_PANEL_CTE} SELECT * FROM panel"

GAMES_BY_MONTH_SQL = f"""WITH {_PANEL_CTE},
placed AS (
    SELECT Game, ds, Hours_watched, rank() OVER (PARTITION BY ds ORDER BY Hours_watched DESC) AS place,
        Hours_watched / nullif(sum(Hours_watched) OVER (PARTITION BY ds), 0) AS share
    FROM panel WHERE Hours_watched IS NOT NULL
)
SELECT p.*, q.place AS previous_place, q.place - p.place AS rise
FROM placed p LEFT JOIN placed q ON q.Game = p.Game AND q.ds = p.ds - INTERVAL 1 MONTH"""

DISTINCT_GAMES_SQL = "SELECT DISTINCT Game FROM game_stats_raw WHERE Game IS NOT NULL AND Game <> ''"

FORECAST_HORIZON_SQL = f"""WITH {_PANEL_CTE}
SELECT max(ds) AS last_ds, CAST(max(ds) + INTERVAL 1 MONTH AS DATE) AS next_ds,
    strftime(max(ds) + INTERVAL 1 MONTH, '%B %Y') AS label
FROM panel"""

LATEST_VALUES_SQL = f"""WITH {_PANEL_CTE}
SELECT Game, max(ds) AS last_ds,
    arg_max_null(Avg_viewers, ds) AS Avg_viewers, arg_max_null(Peak_viewers, ds) AS Peak_viewers,
    arg_max_null(Avg_viewer_ratio, ds) AS Avg_viewer_ratio, arg_max_null(Hours_watched, ds) AS Hours_watched,
    arg_max_null(Hours_streamed, ds) AS Hours_streamed
FROM panel GROUP BY Game"""

GAP_REPORT_SQL = f"""WITH {_PANEL_CTE}
SELECT Game, min(ds) AS first_ds, max(ds) AS last_ds,
    CAST(date_diff('month', min(ds), max(ds)) + 1 AS INTEGER) AS span_months,
    CAST(count(*) AS INTEGER) AS present_months,
    CAST(date_diff('month', min(ds), max(ds)) + 1 - count(*) AS INTEGER) AS missing_months
FROM panel GROUP BY Game"""

STALE_GAMES_SQL = f"""WITH {_PANEL_CTE},
g AS (SELECT Game, max(ds) AS last_ds, count(*) AS n FROM panel GROUP BY Game)
SELECT Game, last_ds, CAST(date_diff('month', last_ds, (SELECT max(ds) FROM panel)) AS INTEGER) AS months_behind
FROM g WHERE n >= 2 AND last_ds < (SELECT max(ds) FROM panel)"""

_SERIES_LISTS = ",\n    ".join(
    f"list({m} ORDER BY ds) FILTER (WHERE {m} IS NOT NULL) AS {m}_s" for m in METRICS
)

NAIVE_FORECAST_SQL = f"""WITH {_PANEL_CTE},
s AS (SELECT Game, {_SERIES_LISTS} FROM panel GROUP BY Game HAVING count(*) >= 2)
SELECT Game, {", ".join(f"{m}_s[-1] AS {m}_pred" for m in METRICS)} FROM s"""


def _moving_average_sql(m: str) -> str:
    s = f"coalesce({m}_s, [])"
    tail = f"list_slice({s}, greatest(len({s}) - 2, 1), len({s}))"
    return f"CASE WHEN len({s}) > 0 THEN list_reduce(list_prepend(0.0, {tail}), lambda a, b: a + b) / len({tail}) END AS {m}_pred"


MOVING_AVERAGE_FORECAST_SQL = f"""WITH {_PANEL_CTE},
s AS (SELECT Game, {_SERIES_LISTS} FROM panel GROUP BY Game HAVING count(*) >= 2)
SELECT Game, {", ".join(_moving_average_sql(m) for m in METRICS)} FROM s"""

TRAINING_SERIES_SQL = f"""WITH {_PANEL_CTE},
elig AS (SELECT Game FROM panel GROUP BY Game HAVING count(*) >= 2),
long AS (UNPIVOT (SELECT Game, ds, {", ".join(METRICS)} FROM panel WHERE Game IN (SELECT Game FROM elig))
    ON {", ".join(METRICS)} INTO NAME metric VALUE y)
SELECT Game, metric, ds, y,
    CAST(row_number() OVER (PARTITION BY Game, metric ORDER BY ds) AS INTEGER) AS position,
    CAST(count(*) OVER (PARTITION BY Game, metric) AS INTEGER) AS n
FROM long"""

SEASONAL_DIFFERENCES_SQL = f"""WITH t AS ({TRAINING_SERIES_SQL}),
l AS (SELECT *, lag(y, 1) OVER w AS y1, lag(y, 12) OVER w AS y12, lag(y, 13) OVER w AS y13
      FROM t WINDOW w AS (PARTITION BY Game, metric ORDER BY position))
SELECT Game, metric, ds, y - y1 - y12 + y13 AS w FROM l WHERE position >= 14"""

QUALITY_BY_FILE_SQL = f"""SELECT src_file, count(*) AS rows, count(*) - count(DISTINCT src_line) AS redelivered,
    count(*) FILTER (WHERE Game IS NULL OR Game = '') AS missing_key,
    count(*) FILTER (WHERE Year IS NULL OR Month IS NULL) AS missing_month,
    CAST(sum({" + ".join(f"CAST({m} IS NULL OR isnan({m}) AS BIGINT)" for m in METRICS)}) AS BIGINT) AS missing_values,
    min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM game_stats_raw GROUP BY src_file"""

DUPLICATE_MONTHS_SQL = f"""WITH {_PANEL_CTE}
SELECT Game, make_date(Year, Month, 1) AS ds, count(*) AS lines, count(DISTINCT src_file) AS files,
    min(Avg_viewers) FILTER (WHERE NOT isnan(Avg_viewers)) AS avg_viewers_min,
    max(Avg_viewers) FILTER (WHERE NOT isnan(Avg_viewers)) AS avg_viewers_max
FROM lines GROUP BY 1, 2 HAVING count(*) >= 2"""
