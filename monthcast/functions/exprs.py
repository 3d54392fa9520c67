"""Column expressions shared by the jobs. All are Spark built-ins, so they stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def nan_to_null(c: Column) -> Column:
    """NaN means missing in the listings; Spark would rank NaN above every number, so it becomes NULL."""
    return F.when(~F.isnan(c), c)


def present_key(key: Column) -> Column:
    """A usable entity key: not null and not the empty string. Names are otherwise kept as exact text."""
    return key.isNotNull() & (key != F.lit(""))


def plain_name(key: Column) -> Column:
    """A name without what spellings differ in: lower case, no white space at either end."""
    return F.lower(F.regexp_replace(key, r"(?U)^\s+|(?<!\s)\s+$", ""))


def month_start(year: Column, month: Column) -> Column:
    """First day of (year, month)."""
    return F.make_date(year, month, F.lit(1))


def month_label(d: Column) -> Column:
    """English month name and four-digit year, e.g. 'July 2025'."""
    return F.date_format(d, "MMMM yyyy")


def months_between_whole(later: Column, earlier: Column) -> Column:
    """Whole months from one month start to another."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def growth_pct(pred: Column, last: Column) -> Column:
    """Percent change from the last observed value to the forecast.

    0 when either side is missing or both are 0; plus or minus infinity when only the last value is 0.
    The division is written as (pred - last) / last * 100, in that order.
    """
    return (
        F.when(pred.isNull() | last.isNull(), F.lit(0.0))
        .when(
            last == 0,
            F.when(pred == 0, F.lit(0.0)).when(pred > 0, F.lit(INF)).otherwise(F.lit(-INF)),
        )
        .otherwise((pred - last) / last * F.lit(100.0))
    )


def format_one_decimal(x: Column) -> Column:
    """One decimal, correctly rounded from the double; infinities print as 'inf' and '-inf'."""
    return (
        F.when(x == F.lit(INF), F.lit("inf"))
        .when(x == F.lit(-INF), F.lit("-inf"))
        .otherwise(F.call_function("format_number", x, F.lit("0.0")))
    )


def competition_level(competition: Column) -> Column:
    """'low' below 100 hours-streamed thousands, 'high' otherwise, also when unknown."""
    return F.when(competition < 100, F.lit("low")).otherwise(F.lit("high"))


def explanation(label: Column, key: Column, growth: Column, competition: Column, is_top: Column) -> Column:
    """The one-sentence explanation shown beside each pick."""
    up = growth >= 0
    return F.concat(
        F.lit("In "),
        label,
        F.lit(", "),
        key,
        F.lit(" is expected to see "),
        F.when(up, F.lit("a growth")).otherwise(F.lit("a decline")),
        F.lit(" in average audience → "),
        F.when(up, F.lit("+")).otherwise(F.lit("")),
        format_one_decimal(growth),
        F.lit("% Avg_viewers, "),
        competition_level(competition),
        F.lit(" competition → "),
        F.when(is_top, F.lit("top pick")).otherwise(F.lit("explore this game")),
        F.lit("!"),
    )


def draw_order(seed: int, key: Column) -> Column:
    """A seeded pseudo-random order of keys: a 64-bit hash of (seed, key).

    Sorting by it and taking the first k draws k keys uniformly without replacement, the same way on
    every run and for any partitioning of the input.
    """
    return F.xxhash64(F.lit(int(seed)), key)
