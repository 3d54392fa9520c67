"""Shared column expressions against their plain-Python meaning."""

import math
import random

from pyspark.sql import functions as F

from monthcast.functions.exprs import format_one_decimal, growth_pct


def test_one_decimal_matches_correct_rounding(spark):
    rng = random.Random(1)
    vals = [0.25, 0.35, 0.05, 0.15, -0.04, -0.05, -0.0, 2.675, 123456.75, -33.35, math.inf, -math.inf]
    vals += [round(rng.uniform(-200, 200), 2) for _ in range(2000)] + [k / 20 for k in range(-400, 400)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(format_one_decimal(F.col("x"))).collect()]
    assert got == [f"{v:.1f}" for v in vals]


def test_growth_cases(spark):
    cases = [(110.0, 100.0), (None, 5.0), (5.0, None), (0.0, 0.0), (3.0, 0.0), (-3.0, 0.0), (90.0, 100.0)]
    df = spark.createDataFrame(cases, "p double, l double")
    got = [r[0] for r in df.select(growth_pct(F.col("p"), F.col("l"))).collect()]
    want = [(110.0 - 100.0) / 100.0 * 100.0, 0.0, 0.0, 0.0, math.inf, -math.inf, (90.0 - 100.0) / 100.0 * 100.0]
    assert got == want
