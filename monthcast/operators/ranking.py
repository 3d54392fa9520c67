"""Places of all games within each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import DATE, KEY

BUCKETS_PER_DOUBLING = 256


def rank_by_month(panel: DataFrame, metric: str = "Hours_watched", key: str = KEY) -> DataFrame:
    """(key, ds, metric, place, share, previous_place, rise) of every panel row with a value.

    A place is 1 plus the number of games with more, so equal values share one. A month holds all games, too many to sort
    in one task: its values are counted, put into narrow buckets in order of size, and ranked within their bucket after
    the counts of all higher buckets.
    """
    rows = panel.where(F.col(metric).isNotNull()).select(key, DATE, metric)
    value = F.col(metric)
    bucket = F.floor(F.signum(value) * F.log2(F.abs(value) + 1) * BUCKETS_PER_DOUBLING)
    counts = rows.groupBy(DATE, metric).agg(F.count("*").alias("n")).withColumn("bucket", bucket)

    def more(*group: str, by: str):
        """Games with more, among those of the group."""
        before = Window.partitionBy(*group).orderBy(F.desc(by)).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(before), F.lit(0))

    buckets = counts.groupBy(DATE, "bucket").agg(F.sum("n").alias("n"), F.sum(value * F.col("n")).alias("total"))
    buckets = buckets.select(DATE, "bucket", more(DATE, by="bucket").alias("above"), F.sum("total").over(Window.partitionBy(DATE)).alias("total"))
    places = counts.withColumn("within", more(DATE, "bucket", by=metric)).join(buckets, [DATE, "bucket"])
    places = places.select(DATE, metric, (F.col("above") + F.col("within") + 1).cast("int").alias("place"), "total")

    months = Window.partitionBy(key).orderBy(DATE)
    previous = F.when(F.lag(DATE).over(months) == F.add_months(DATE, -1), F.lag("place").over(months))
    ranked = rows.join(places, [DATE, metric]).withColumn("previous_place", previous)
    return ranked.select(
        key, DATE, metric, "place", F.when(F.col("total") != 0, value / F.col("total")).alias("share"),
        "previous_place", (F.col("previous_place") - F.col("place")).alias("rise"),
    )
