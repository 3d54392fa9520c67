"""Personal data against plain regular expressions, and strings that only their context gives away."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from monthcast.llm import personal

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    out = []
    for order, (kind, expression) in enumerate(PLAIN.items()):
        for m in re.finditer(expression, text or ""):
            number = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                or kind == "card" and 14 <= len(number) <= 19 and luhn(number) or kind == "phone" and 10 <= len(number) <= 15
            ):
                out.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return [s for *_, s in sorted(out)]


# All addresses and numbers are made up for the test.
ODD = [
    None, "", "x", "a@b.c", "a@b.c_d@e.f", "a@b@c.d", "a.b+c@x-y.zz.", "é@b.cc ü a@b.cc", "a@b..c a@-.-", "1.2.3.4.5 256.1.1.1 01.002.0003.255", "1.2.3",
    "4111 1111 1111 1111", "4111-1111-1111-1111 4111111111111112", "card 4111  1111 1111 1111", "+1 (132) 555-1352.", "+1 (132) 555-1352 +49 30", "+1(((((", "+12345678901234567",
    "+4111111111111111 or 10.0.0.1@x.yy", "🙂🙂 a@b.cc 🙂 10.0.0.1", "a@b.cc " * 3_000,
]
LONG = ["a" * 200_000, "1" * 200_000, "a@" * 50_000, "1 " * 100_000, "+1 " + "(" * 100_000, "1.2." * 40_000, "a@b" + ".c" * 100_000]


def test_base_spans_equal_plain_expressions(spark):
    draw = random.Random(5)
    bits = ["a", "b.c", "@", ".", "1", "22", "255", "4111111111111111", "-", " ", "+", "(", ")", "_", "é", "x.yy", "555"]
    texts = ODD + ["".join(draw.choices(bits, k=draw.randint(5, 60))) for _ in range(600)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, kind string").repartition(8)
    got = {r.doc_id: r for r in personal.personal_data(docs).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        want = plain_spans(text)
        assert got[k].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), (text or "")[:80]
        assert [got[k][f"n_{kind}"] for kind in PLAIN] == [sum(s.startswith(kind) for s in want) for kind in PLAIN]
        assert set(want) <= set(got[k].spans.split(",")) | {""}


def test_long_runs_of_one_kind_are_read_once(spark):
    docs = spark.createDataFrame(list(enumerate(LONG)), "doc_id long, text string")
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in personal.personal_data(docs).collect()}
    assert got == {0: (0, 0, 0, 0), 1: (0, 0, 0, 0), 2: (0, 0, 0, 0), 3: (0, 0, 0, 0), 4: (0, 0, 0, 0), 5: (0, 20_000, 0, 0), 6: (1, 0, 0, 0)}


def test_context_finds_other_forms_and_leaves_the_rest(spark):
    draw = random.Random(9)
    texts = [f"Please call me under +1 ({draw.randint(100, 999)}) 555-{draw.randint(1000, 9999)} today" for _ in range(30)]
    texts += [f"Order no {draw.randint(10**7, 10**8)} was sent" for _ in range(30)]
    other = "so call me under 030/5551234 today"
    texts += [other, other, "Order no 5550001234 was sent", "we sold 12345678 pieces"]
    got = personal.personal_data(spark.createDataFrame([(k // 2, t) for k, t in enumerate(texts)], "doc_id long, text string"))
    found = [r for r in got.collect() if r.spans and not r.n_phone]
    assert [(r.doc_id, r.spans) for r in found] == [(30, f"phone:{other.index('030')}:{other.index(' today')}")] * 2
    assert got.where("n_phone = 1").count() == 30 and got.count() == 64


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert personal.personal_data(spark.createDataFrame([], schema)).count() == 0
    rows = personal.personal_data(spark.createDataFrame([(None, "a@b.cc"), (None, "a@b.cc"), (1, None)], schema)).collect()
    assert sorted((r.doc_id or 0, r.n_email) for r in rows) == [(0, 1), (0, 1), (1, 0)]
