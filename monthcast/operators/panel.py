"""The monthly panel and the per-game views built on it.

The panel has one row per (Game, month start ``ds``). It is the input of every forecast and ranking job.

Plan shape: the raw listing rows are pruned and filtered at the Parquet scan, re-delivered lines are
removed by a hash ``distinct`` (well spread, since line identities are nearly unique), and the
(Game, ds) groups are collapsed by partial-then-final hash aggregates. The partial aggregate runs
before the shuffle, so a hot game that holds a large share of all rows sends one partial row per map
task per month instead of all of its rows.

Everything keyed by game alone reads ``game_histories``: one row per game with its panel rows as a
month-ordered array. A game has at most one panel row per calendar month, so the array is bounded by
the month span of the data, not by the data size. Per-game work (forecasts, grids, lookups) then runs
without further shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import month_label, month_start, months_between_whole, nan_to_null, present_key
from ..schema import DATE, KEY, METRICS


REQUEST_SLICES = 64


def kept_lines(raw: DataFrame, key: str = KEY, metrics=METRICS, rank: bool = True, also=()) -> DataFrame:
    """Listing lines the panel keeps: key, Year and Month present, each (src_file, src_line) once.

    Copies of a line are identical in every column, so removing them is a ``distinct`` over the
    pruned columns: a hash aggregate keyed by the whole row, combined map-side before its shuffle.
    """
    cols = [key, "Year", "Month", *(["Rank"] if rank else []), *metrics, "src_file", "src_line", *also]
    return (
        raw.select(*cols)
        .where(present_key(F.col(key)) & F.col("Year").isNotNull() & F.col("Month").isNotNull())
        .distinct()
    )


def collapse_months(lines: DataFrame, key: str = KEY, metrics=METRICS, rank: bool = True) -> DataFrame:
    """One row per (key, month start) from deduplicated listing lines.

    Metrics are means ignoring null and NaN. Rank takes the first non-null value in file order, the
    smallest (src_file, src_line); Year and Month are those of the month itself, which is what the first
    value in file order is, since every kept line has both.

    The means are one hash aggregate over (key, ds). The first Rank is found in two steps that keep
    fixed-width buffers: the first line per (key, ds, file) by line number (a hash aggregate, combined
    map-side), then the first file per (key, ds) over those few rows. Both results are partitioned by
    (key, ds), so joining them needs no further exchange of the raw rows.
    """
    # ds is never null for kept lines; stating it on both branches keeps their deduplication subtrees
    # identical (the join would otherwise add it to one side only), so the raw shuffle is reused.
    lines = lines.withColumn(DATE, month_start(F.col("Year"), F.col("Month"))).where(F.col(DATE).isNotNull())
    averages = [F.avg(nan_to_null(F.col(m))).alias(m) for m in metrics]
    means = lines.groupBy(key, DATE).agg(*averages) if averages else lines.select(key, DATE).distinct()
    months = [key, DATE, F.year(DATE).alias("Year"), F.month(DATE).alias("Month")]
    if not rank:
        return means.select(*months, *metrics)
    # No filter on Rank here: a filter would be pushed below the deduplication and split it into a
    # second scan and shuffle of the raw rows. Null ranks are skipped through a null ordering instead.
    per_file = lines.groupBy(key, DATE, "src_file").agg(
        F.min_by("Rank", F.when(F.col("Rank").isNotNull(), F.col("src_line"))).alias("Rank")
    )
    first_rank = per_file.groupBy(key, DATE).agg(
        F.min_by("Rank", F.when(F.col("Rank").isNotNull(), F.col("src_file"))).alias("Rank")
    )
    return means.join(first_rank, [key, DATE], "left").select(*months, F.col("Rank").cast("int"), *metrics)


def build_monthly_panel(raw: DataFrame, key: str = KEY, metrics=METRICS, rank: bool = True) -> DataFrame:
    """Collapse raw listing rows into the monthly panel (Game, ds, Year, Month, Rank, five metrics).

    Jobs that need only some metrics, or no Rank, name what they need; the rest is neither read nor shuffled.
    """
    return collapse_months(kept_lines(raw, key, metrics, rank), key, metrics, rank)


def restrict_to_cutoff(panel: DataFrame, cutoff) -> DataFrame:
    """Panel rows up to and including the month ``cutoff`` (a date or 'YYYY-MM-DD' text)."""
    if cutoff is None:
        return panel
    return panel.where(F.col(DATE) <= F.to_date(F.lit(str(cutoff))))


def game_histories(panel: DataFrame, key: str = KEY, metrics=METRICS) -> DataFrame:
    """One row per game: panel row count, first and last month, and all rows as a month-ordered array.

    ``hist`` is ARRAY<STRUCT<ds, Rank, metrics...>> sorted by ds, with those of Rank and the metrics that the panel has.
    """
    row = F.struct(F.col(DATE).alias(DATE), *[F.col(c).alias(c) for c in ("Rank", *metrics) if c in panel.columns])
    return panel.groupBy(key).agg(
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        F.min(DATE).alias("first_ds"),
        F.max(DATE).alias("last_ds"),
        F.sort_array(F.collect_list(row)).alias("hist"),
    )


def eligible(histories: DataFrame, min_rows: int = 2) -> DataFrame:
    """Games with at least ``min_rows`` panel rows, counting rows whose metrics are all null."""
    return histories.where(F.col("n_rows") >= min_rows)


def distinct_entities(raw: DataFrame, key: str = KEY) -> DataFrame:
    """Every non-empty game name of the raw listings, exact text, whether or not its months are known."""
    return raw.select(key).where(present_key(F.col(key))).distinct()


def forecast_horizon(panel: DataFrame) -> DataFrame:
    """One row: the panel's latest month, the month after it, and that month's label."""
    last = panel.agg(F.max(DATE).alias("last_ds"))
    nxt = F.add_months(F.col("last_ds"), 1)
    return last.select("last_ds", nxt.alias("next_ds"), month_label(nxt).alias("label"))


def latest_values(panel: DataFrame, key: str = KEY, metrics=METRICS) -> DataFrame:
    """Each game's values in its own latest panel month, nulls included (no fallback to earlier months)."""
    return panel.groupBy(key).agg(
        F.max(DATE).alias("last_ds"), *[F.max_by(F.col(m), F.col(DATE)).alias(m) for m in metrics]
    )


def regularize_monthly(histories: DataFrame, key: str = KEY, metrics=METRICS) -> DataFrame:
    """Every month from each game's first to its last panel month; months not in the panel are null rows.

    Built from the per-game arrays with a map lookup, so it needs no join and no shuffle after the
    histories.
    """
    by_month = F.map_from_entries(F.transform("hist", lambda x: F.struct(x[DATE], x)))
    grid = F.sequence(F.col("first_ds"), F.col("last_ds"), F.expr("INTERVAL 1 MONTH"))
    cells = F.transform(grid, lambda d: F.struct(d.alias("d"), F.element_at(by_month, d).alias("r")))
    out = histories.select(key, F.explode(cells).alias("c"))
    return out.select(
        key,
        F.col("c.d").alias(DATE),
        F.col("c.r.Rank").alias("Rank"),
        *[F.col(f"c.r.{m}").alias(m) for m in metrics],
        F.col("c.r").isNotNull().alias("observed"),
    )


def monthly_gap_report(histories: DataFrame, key: str = KEY) -> DataFrame:
    """Per game: first and last month, months spanned, months present and months missing."""
    span = (months_between_whole(F.col("last_ds"), F.col("first_ds")) + 1).cast("int")
    return histories.select(
        key,
        "first_ds",
        "last_ds",
        span.alias("span_months"),
        F.col("n_rows").alias("present_months"),
        (span - F.col("n_rows")).cast("int").alias("missing_months"),
    )


def stale_games(histories: DataFrame, horizon: DataFrame, key: str = KEY) -> DataFrame:
    """Eligible games whose data ended before the panel's latest month, and by how many months."""
    h = F.broadcast(horizon.select(F.col("last_ds").alias("_panel_last")))
    return (
        eligible(histories)
        .crossJoin(h)
        .where(F.col("last_ds") < F.col("_panel_last"))
        .select(key, "last_ds", months_between_whole(F.col("_panel_last"), F.col("last_ds")).alias("months_behind"))
    )


def history_lookup(requests: DataFrame, histories: DataFrame, key: str = KEY, metrics=METRICS) -> DataFrame:
    """Each request's game history, one row per request and panel month; exact-name matches only.

    A popular game may hold a third of all requests, each of which is multiplied by its months. Requests are therefore
    dealt over ``REQUEST_SLICES`` slices per game, and a history is copied to the slices that have a request.
    """
    sliced = requests.select("lookup_id", key, F.pmod(F.xxhash64("lookup_id"), F.lit(REQUEST_SLICES)).alias("_slice"))
    copies = sliced.select(key, "_slice").distinct().join(histories.select(key, "hist"), key)
    joined = sliced.join(copies, [key, "_slice"])
    rows = joined.select("lookup_id", key, F.explode("hist").alias("r"))
    return rows.select(
        "lookup_id", key, F.col(f"r.{DATE}").alias(DATE), F.col("r.Rank").alias("Rank"),
        *[F.col(f"r.{m}").alias(m) for m in metrics],
    )
