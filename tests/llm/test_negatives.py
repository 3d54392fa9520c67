"""Hard negatives against scoring every pair."""

import random

import pytest
from pyspark.sql import functions as F

from monthcast.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, length string"


def every_pair(rows, every=4):
    """The expected rows: plain integer arithmetic over all pairs."""
    kept = {}
    for i, v, label, _ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        if i is None or v is None or label is None or any(x is None or x != x or abs(x) == float("inf") for x in v):
            continue
        kept.setdefault(i, (label, [int((256 * x) // 1) for x in v]))
    out = set()
    for i, (label, v) in kept.items():
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other == label) for j, (other, w) in kept.items() if j != i)
        for p, j, _ in [s for s in scored if s[2]][:5]:
            hard = [(n, k) for n, k, same in scored if not same and 80 * -p <= 100 * -n <= 100 * -p]
            out |= {(i, j, rank, k, -p, -n) for rank, (n, k) in enumerate(hard[:5], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors around a few directions, of several lengths, with copies and unusable rows."""
    draw = random.Random(2)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    out = []
    for i in range(400):
        size = draw.choice([0.1, 1.0, 1.0, 5.0])
        out.append((i, [round(size * (c + draw.gauss(0, 0.5)) * 64) / 64 for c in draw.choice(centres)], draw.randrange(3), "x"))
    out += [(400 + k, out[8][1], k % 2, "x") for k in range(40)] + [(444, [0.0] * 6, 1, "x"), (448, [1.0, 2.0], 1, "x")]
    out += [(452, None, 1, None), (456, [1.0] * 6, None, None), (460, [1.0, None], 1, None), (464, [float("nan")] * 6, 1, None), (None, [1.0] * 6, 1, None)]
    return out + [out[0], out[7]]


def test_equals_scoring_every_pair(spark, rows, monkeypatch):
    df = spark.createDataFrame(rows, SCHEMA)
    want = every_pair(rows)
    assert len(want) > 500
    assert sorted(map(tuple, negatives.hard_negatives(df, F.col("id") % 4 == 0).collect())) == sorted(want)
    for name, size in (("PART_ROWS", 120), ("BUCKET_ROWS", 16), ("ANCHOR_ROWS", 60)):
        monkeypatch.setattr(negatives, name, size)
    assert sorted(map(tuple, negatives.hard_negatives(df, F.col("id") % 4 == 0).collect())) == sorted(want)


def test_coordinates_exclude_rows_but_never_one_that_reaches_the_score():
    draw = negatives.np.random.default_rng(1)
    rows = negatives.np.floor(draw.normal(size=(500, 8)) * 100)
    bucket = negatives.buckets_of(negatives.np.arange(500), negatives.np.zeros(500), rows)[0]
    left = 0
    for anchor in rows[:50]:
        scores = bucket.rows @ anchor
        for least in (negatives.np.sort(scores)[-3], scores.max() + 1):
            some = bucket.reaching(anchor, float(negatives.np.linalg.norm(anchor)), least)
            assert set(negatives.np.flatnonzero(scores >= least)) <= set(some)
            left += len(some)
    assert left < 2 / 3 * 50 * 2 * 500


def test_no_rows_and_no_anchors(spark, rows):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 4 == 0).count() == 0
    assert negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(False)).count() == 0
