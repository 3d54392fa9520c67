"""The monthly panel as it stood at any past moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.exprs import month_start, nan_to_null
from ..schema import DATE, KEY, METRICS
from .panel import kept_lines


def panel_history(raw: DataFrame, key: str = KEY, metrics=METRICS) -> DataFrame:
    """One row per (key, ds) and moment at which lines for it landed: (valid_from, valid_to, lines, Rank, metrics).

    A state holds from ``valid_from`` until the next one; ``valid_to`` is null for the present one. It is what the panel makes of
    all lines landed by then. Lines are first summed by moment, before the shuffle, so that a game with very many lines a month sends few
    rows; the states are running sums over these.
    """
    lines = kept_lines(raw, key, metrics, also=("loaded_at",)).withColumn(DATE, month_start(F.col("Year"), F.col("Month")))
    first = F.min(F.when(F.col("Rank").isNotNull(), F.struct("src_file", "src_line", "Rank"))).alias("_first")
    values = [nan_to_null(F.col(m)) for m in metrics]
    moments = lines.groupBy(key, DATE, F.col("loaded_at").alias("valid_from")).agg(
        F.count("*").alias("lines"), first, *[F.sum(v).alias(f"_s_{m}") for m, v in zip(metrics, values)],
        *[F.count(v).alias(f"_n_{m}") for m, v in zip(metrics, values)],
    )
    order = Window.partitionBy(key, DATE).orderBy("valid_from")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    means = [F.try_divide(F.sum(f"_s_{m}").over(so_far), F.sum(f"_n_{m}").over(so_far)).alias(m) for m in metrics]
    return moments.select(
        key, DATE, "valid_from", F.lead("valid_from").over(order).alias("valid_to"), F.sum("lines").over(so_far).alias("lines"),
        F.min("_first").over(so_far)["Rank"].cast("int").alias("Rank"), *means,
    )
