"""Per-series features: the values each model is fitted to.

A series is one game's non-null values of one metric in month order; months without a value are
skipped, not filled, so position t and "lag 12" count observations, not calendar months. All features
are array expressions over ``series_table`` rows, which come from the per-game histories by a generator,
so nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import DATE, KEY, LSTM_WINDOW, METRICS
from .panel import eligible


def series_struct(metric: str):
    """STRUCT<metric, dss ARRAY<DATE>, ys ARRAY<DOUBLE>> of one metric from a ``hist`` column."""
    obs = F.filter("hist", lambda x: x[metric].isNotNull())
    return F.struct(
        F.lit(metric).alias("metric"),
        F.transform(obs, lambda x: x[DATE]).alias("dss"),
        F.transform(obs, lambda x: x[metric]).alias("ys"),
    )


def series_table(histories: DataFrame, metrics=METRICS, key: str = KEY) -> DataFrame:
    """One row per eligible game and metric: (key, metric, n, dss, ys)."""
    s = F.explode(F.array(*[series_struct(m) for m in metrics])).alias("s")
    return (
        eligible(histories)
        .select(key, s)
        .select(key, "s.metric", F.size("s.ys").cast("int").alias("n"), "s.dss", "s.ys")
    )


def training_series(series: DataFrame, key: str = KEY) -> DataFrame:
    """Long table (key, metric, ds, y, position, n): every observed value with its 1-based position."""
    z = F.posexplode(F.arrays_zip(F.col("dss").alias("d"), F.col("ys").alias("y")))
    out = series.select(key, "metric", "n", z.alias("pos", "p"))
    return out.select(
        key, "metric", F.col("p.d").alias(DATE), F.col("p.y").alias("y"),
        (F.col("pos") + 1).cast("int").alias("position"), "n",
    )


def next_period(series: DataFrame) -> DataFrame:
    """Adds ``last_ds`` (month of the last value, null when empty) and ``next_ds`` (the month after)."""
    last = F.element_at(F.col("dss"), -1)
    last = F.when(F.col("n") > 0, last)
    return series.withColumn("last_ds", last).withColumn("next_ds", F.add_months(F.col("last_ds"), 1))


def calendar_regressors(series: DataFrame, key: str = KEY) -> DataFrame:
    """Year and month of every series month (is_future false) and of each series' next month (true)."""
    past = F.transform("dss", lambda d: F.struct(d.alias("d"), F.lit(False).alias("f")))
    future = F.when(
        F.col("n") > 0,
        F.array(F.struct(F.add_months(F.element_at("dss", -1), 1).alias("d"), F.lit(True).alias("f"))),
    ).otherwise(F.array().cast("array<struct<d:date,f:boolean>>"))
    rows = series.select(key, "metric", F.explode(F.concat(past, future)).alias("r"))
    return rows.select(
        key, "metric", F.col("r.d").alias(DATE), F.year("r.d").alias("year"), F.month("r.d").alias("month"),
        F.col("r.f").alias("is_future"),
    )


def with_scaled(series: DataFrame) -> DataFrame:
    """Adds lo, hi and ``zs``: each value scaled by the series' own range, 0 when the range is 0."""
    lo, hi = F.array_min("ys"), F.array_max("ys")
    s = series.withColumn("lo", lo).withColumn("hi", hi)
    return s.withColumn(
        "zs",
        F.transform(
            "ys",
            lambda y: F.when(F.col("hi") == F.col("lo"), F.lit(0.0)).otherwise((y - F.col("lo")) / (F.col("hi") - F.col("lo"))),
        ),
    )


def minmax_scale(series: DataFrame, key: str = KEY) -> DataFrame:
    """Long table (key, metric, ds, y, lo, hi, y_scaled); lo + y_scaled * (hi - lo) maps back to y."""
    s = with_scaled(series)
    z = F.explode(F.arrays_zip(F.col("dss").alias("d"), F.col("ys").alias("y"), F.col("zs").alias("z")))
    out = s.select(key, "metric", "lo", "hi", z.alias("p"))
    return out.select(key, "metric", F.col("p.d").alias(DATE), F.col("p.y").alias("y"), "lo", "hi", F.col("p.z").alias("y_scaled"))


def lag_sequences(series: DataFrame, window: int = LSTM_WINDOW, key: str = KEY) -> DataFrame:
    """Windows of ``window`` scaled values with the next scaled value as label, for series with n > window.

    One sample per position t = window+1..n (ds = month of t, is_input false), plus the prediction input:
    the last ``window`` values, label null, ds = the month after the last value, is_input true.
    """
    s = with_scaled(series).where(F.col("n") > window)
    ts = F.sequence(F.lit(window + 1), F.col("n"))
    samples = F.transform(
        ts,
        lambda t: F.struct(
            F.element_at("dss", t).alias("d"),
            F.slice("zs", t - window, window).alias("x"),
            F.element_at("zs", t).alias("label"),
            F.lit(False).alias("is_input"),
        ),
    )
    last = F.array(
        F.struct(
            F.add_months(F.element_at("dss", -1), 1).alias("d"),
            F.slice("zs", F.col("n") - (window - 1), window).alias("x"),
            F.lit(None).cast("double").alias("label"),
            F.lit(True).alias("is_input"),
        )
    )
    rows = s.select(key, "metric", F.explode(F.concat(samples, last)).alias("r"))
    return rows.select(key, "metric", F.col("r.d").alias(DATE), F.col("r.x").alias("x"), "r.label", "r.is_input")


def chronological_split(series: DataFrame, window: int = LSTM_WINDOW, holdout: float = 0.2, key: str = KEY) -> DataFrame:
    """Numbers each series' training samples 1..m in month order; the last fifth is held out.

    split is 'train' when sample_no <= floor(m * (1 - holdout)), else 'holdout'.
    """
    keep_num, keep_den = round((1 - holdout) * 100), 100
    s = series.where(F.col("n") > window).withColumn("m", F.col("n") - window)
    train_n = F.floor(F.col("m") * keep_num / keep_den)
    nums = F.sequence(F.lit(1), F.col("m"))
    rows = s.select(key, "metric", "dss", train_n.alias("train_n"), F.explode(nums).alias("k"))
    return rows.select(
        key, "metric", F.element_at("dss", F.col("k") + window).alias(DATE), F.col("k").cast("int").alias("sample_no"),
        F.when(F.col("k") <= F.col("train_n"), F.lit("train")).otherwise(F.lit("holdout")).alias("split"),
    )


def seasonal_differences(series: DataFrame, period: int = 12, key: str = KEY) -> DataFrame:
    """w[t] = y[t] - y[t-1] - y[t-period] + y[t-period-1] for positions t >= period + 2."""
    first = period + 2
    s = series.where(F.col("n") >= first)
    ts = F.sequence(F.lit(first), F.col("n"))

    def y(i):
        return F.element_at("ys", i)

    cells = F.transform(
        ts,
        lambda t: F.struct(
            F.element_at("dss", t).alias("d"),
            (y(t) - y(t - 1) - y(t - period) + y(t - period - 1)).alias("w"),
        ),
    )
    rows = s.select(key, "metric", F.explode(cells).alias("r"))
    return rows.select(key, "metric", F.col("r.d").alias(DATE), F.col("r.w").alias("w"))
