"""Emerging games: new games that draw more viewers than other games did at the same age."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.exprs import months_between_whole
from ..schema import DATE, KEY

NEW_MONTHS = 12
PLACE_STEPS = 4096


def _lower_counts(rows: DataFrame, group: list[str], step: Column, order: list[Column], count: Column) -> DataFrame:
    """Adds ``lower``: the sum of ``count`` over the rows of the same group that come earlier in ``order``.

    ``step`` is a coarse value that rises along the order. Only the steps' sums are put in order as a whole, so that no task
    has to sort a whole group.
    """
    rows = rows.withColumn("_step", step).withColumn("_count", count)
    steps = rows.groupBy(*group, "_step").agg(F.sum("_count").alias("_sum"))
    earlier_steps = Window.partitionBy(*group).orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier_steps), F.lit(0))).drop("_sum")
    inside = Window.partitionBy(*group, "_step").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = rows.join(steps, [*group, "_step"])
    return joined.withColumn("lower", F.col("_before") + F.coalesce(F.sum("_count").over(inside), F.lit(0))).drop("_step", "_count", "_before")


def emerging_games(panel: DataFrame, key: str = KEY, value: str = "Avg_viewers") -> DataFrame:
    """(key, start, age, value, peers, ahead_of, place) of games that started less than a year before the panel's end.

    A game's age in a month is the number of months since its first one, whatever months are missing between. Its peers are the
    other games with a value at that age; ``ahead_of`` is the share of them that had less. Games that are there from the panel's
    first month on take no part, since their real start is unknown.
    """
    starts = panel.groupBy(key).agg(F.min(DATE).alias("start"))
    span = F.broadcast(panel.agg(F.min(DATE).alias("first"), F.max(DATE).alias("last")))
    aged = panel.select(key, DATE, F.col(value).alias("v")).where("v IS NOT NULL").join(starts, key).crossJoin(span).where("start > first")
    aged = aged.withColumn("age", months_between_whole(F.col(DATE), F.col("start"))).where(F.col("age") < NEW_MONTHS)

    by_value = aged.groupBy("age", "v").agg(F.count("*").alias("games"))
    step = F.signum("v") * F.floor(F.log2(1 + F.abs("v")) * 64)
    below = _lower_counts(by_value, ["age"], step, [F.col("v")], F.col("games")).select("age", "v", "lower")
    totals = by_value.groupBy("age").agg((F.sum("games") - 1).alias("peers"))

    new = aged.where(F.col(DATE) == F.col("last")).join(below, ["age", "v"]).join(F.broadcast(totals), "age")
    new = new.withColumn("ahead_of", F.when(F.col("peers") > 0, F.col("lower") / F.col("peers"))).drop("lower")
    order = [F.desc_nulls_last("ahead_of"), F.desc("v"), F.col(key)]
    placed = _lower_counts(new, [], F.coalesce(-F.floor(F.col("ahead_of") * PLACE_STEPS), F.lit(1)), order, F.lit(1))
    return placed.select(key, "start", "age", F.col("v").alias(value), "peers", "ahead_of", (F.col("lower") + 1).cast("int").alias("place"))
