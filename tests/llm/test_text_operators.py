"""Text operators against brute force, exact round trips and held-out rows, on small tables that the tests build."""

import collections
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from monthcast.llm import articles, decontaminate, embeddings, language, lines, packing, passages, quality, sharding, simhash
from monthcast.llm.common import components, possibly_in
from monthcast.llm.hnsw import SmallWorld
from monthcast.llm.recurrent import BiLstm, padded

ODD_TEXTS = [None, "", " \n\t ", "x", "a b", "word " * 30_000, "é" * 500]


def sentence(draw, n, letters="abcdefgh"):
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented documents: copies, edited copies, shared lines and odd texts, with a clashing extra column."""
    draw = random.Random(3)
    texts = [sentence(draw, 120) + ".\n" + sentence(draw, 60) for _ in range(25)]
    texts += texts[:4] + [texts[5].replace(" ", "  ", 1), texts[6][:-3] + "zzz", "tail " + texts[7], texts[8] + "\n" + texts[9]]
    rows = [(i, t, "en" if i % 2 else None, "left") for i, t in enumerate(texts + ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, size string")


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: (r.text or "").encode() for r in docs.collect()}


def groups_of(ids, linked):
    lowest = {i: i for i in ids}
    while any(lowest[a] != lowest[b] for a, b in linked):
        for a, b in linked:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest


def test_components_match_label_spreading(spark):
    draw = random.Random(1)
    edges = [(draw.randrange(60), draw.randrange(60)) for _ in range(45)] + [(100 + k, 101 + k) for k in range(30)]
    want = groups_of({v for e in edges for v in e}, edges)
    got = {r.id: r.component_id for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: v for k, v in want.items() if k != v}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_filter_by_id_keeps_all_that_match_and_few_others(spark):
    rows, ids = spark.range(-20_000, 20_000).withColumnRenamed("id", "doc_id"), spark.range(-30_000, 30_000, 97).withColumnRenamed("id", "doc_id")
    want = {r.doc_id for r in ids.collect() if -20_000 <= r.doc_id < 20_000}
    found = [r.doc_id for r in possibly_in(rows, ids).collect()]
    assert want <= set(found) and len(found) == len(set(found)) < len(want) + 10


def test_simhash_groups_match_all_pairs(docs, texts):
    prints = {i: simhash.fingerprint(t, 3) for i, t in texts.items()}
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", c) for i, c in groups_of(prints, near).items()}
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_near_fingerprints_finds_every_pair(spark, bits):
    draw = random.Random(bits)
    prints = [draw.getrandbits(64) for _ in range(30)]
    prints = sorted({p ^ sum({1 << draw.randrange(64) for _ in range(draw.randint(0, 4))}) for p in prints for _ in range(4)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    want = {frozenset((a, b)) for a, p in zip(signed, prints) for b, q in zip(signed, prints) if p < q and (p ^ q).bit_count() <= bits}
    got = simhash.near_fingerprints(spark.createDataFrame([(s,) for s in signed], "bits long"), bits).collect()
    assert {frozenset(r) for r in got} == want and len(got) == len(want)


def test_removed_passages_match_all_windows(docs, texts):
    seen = collections.defaultdict(list)
    for i, t in texts.items():
        for p in range(len(t) - 399):
            seen[hash(t[p : p + 400])].append((i, p))
    want = {}
    cover = {i: np.zeros(len(t) + 1, int) for i, t in texts.items()}
    for places in seen.values():
        for i, p in places if len(places) > 1 else ():
            cover[i][p] += 1
            cover[i][p + 400] -= 1
    for i, t in texts.items():
        gone = np.cumsum(cover[i])[:-1] > 0
        want[i] = (np.frombuffer(t, np.uint8)[~gone].tobytes(), len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()))
    assert {r.doc_id: (bytes(r.text), r.n_bytes, r.n_removed, r.n_spans) for r in passages.drop_repeats(docs).collect()} == want
    assert passages.drop_repeats(docs.limit(0)).count() == 0


def test_runs_cover_each_start_once_across_chunks(monkeypatch):
    monkeypatch.setattr(passages, "CHUNK", 4096)
    text = random.Random(2).randbytes(20_000)
    first, end, _ = passages.runs(text)
    assert first[0] == 0 and (first[1:] == end[:-1]).all() and end[-1] == len(text) - passages.PASSAGE + 1


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
        row = new
    return row[-1]


def test_lines_within_edits_share_a_segment():
    draw = random.Random(4)
    for _ in range(3000):
        a = bytes(draw.choices(b"abc", k=draw.randint(6, 14)))
        b = bytearray(a)
        for _ in range(draw.randint(0, 4)):
            at = draw.randrange(len(b))
            b[at : at + draw.randint(0, 1)] = draw.choice([b"", b"a", b"c"])
        b = bytes(b) or b"a"
        for edits in (1, 2, 3):
            assert lines.within_edits(a, b, edits) == (distance(a, b) <= edits)
            if distance(a, b) <= edits < min(len(a), len(b)):
                short, long = sorted((a, b), key=len)
                assert set(lines.index_keys(short, edits)) & set(lines.probe_keys(long, edits))
                changed = lines.parities(a) ^ lines.parities(b)
                assert (changed & 0xFFFFFFFF).bit_count() <= 2 * edits and (changed >> 32).bit_count() <= 4 * edits


def test_repeated_lines_match_all_pairs(docs, texts):
    found = [(i, n, x.strip()) for i, t in texts.items() for n, x in enumerate(t.split(b"\n")) if len(x.strip()) >= lines.MIN_BYTES]
    near = lambda x, y: x == y or min(len(x), len(y)) >= lines.MIN_NEAR_BYTES and lines.within_edits(x, y, 2)
    group = groups_of([f[:2] for f in found], [(a[:2], b[:2]) for a in found for b in found if a[:2] < b[:2] and near(a[2], b[2])])
    want = {k for k, v in group.items() if k != v}
    assert {(r.doc_id, r.number) for r in lines.repeated_lines(docs).collect()} == want and want
    kept = lines.drop_repeated_lines(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.select("doc_id").collect()} >= set(range(4, 25))


def test_shards_fit_and_keep_all_rows(docs):
    many = docs.union(docs.where("doc_id = 3").crossJoin(docs.sparkSession.range(50)).drop("id"))
    rows = sharding.shard(many, ["doc_id"], F.octet_length("text"), limit=3000).withColumn("n", F.coalesce(F.octet_length("text"), F.lit(0))).collect()
    sums = collections.defaultdict(list)
    for r in rows:
        sums[r.shard, r.shard_bytes].append(r.n)
    assert len(rows) == many.count() and len({s for s, _ in sums}) == len(sums)
    assert all(sum(v) == size and (size <= 3000 or len(v) == 1) for (_, size), v in sums.items())
    assert sharding.shard(docs.limit(0), ["doc_id"], F.octet_length("text")).count() == 0


def test_leaks_are_found_through_edits(spark):
    draw = random.Random(6)
    items = [sentence(draw, 20) for _ in range(5)]
    words = items[1].split()
    edited = " ".join("other" if k in (5, 12) else w.upper() for k, w in enumerate(words)) + "."
    rows = [(0, sentence(draw, 300)), (1, f"{sentence(draw, 50)} {items[0]}, {sentence(draw, 50)}"), (2, f"{sentence(draw, 9)} {edited}"), (3, " ".join(words[:8])), (4, None), (5, "")]
    train = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame([*enumerate(items), (8, None), (9, "too short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, round(r.similarity, 2)) for r in decontaminate.find_leaks(train, tests).collect()} == {(1, 0, 1.0), (2, 1, 0.9)}
    assert {r.doc_id for r in decontaminate.drop_leaks(train, tests).collect()} == {0, 3, 4, 5}
    assert decontaminate.find_leaks(train, tests.limit(0)).count() == 0


@pytest.mark.parametrize("size", [8, 10, 14, 15, 20, 24, 40, 60])
def test_items_with_a_fifth_of_the_words_changed_are_found(spark, size):
    """Invented test items and copies: each fifth word changed, words changed at random places, an exact copy beside them."""
    draw = random.Random(size)
    item = draw.sample([a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"], size)
    allowed = size // 5
    places = [range(4, size, 5)] + [draw.sample(range(size), allowed) for _ in range(30)] + [range(1, 1 + allowed), []]
    copies = [" ".join("other" if k in where else w for k, w in enumerate(item)) for where in places]
    train = spark.createDataFrame([(i, f"{sentence(draw, 30)} {c} {sentence(draw, 30)}") for i, c in enumerate(copies)], "doc_id long, text string")
    tests = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    for rows in (train, train.where("doc_id = 0")):
        found = {r.doc_id: r.similarity for r in decontaminate.find_leaks(rows, tests).collect()}
        assert found == {r.doc_id: (size - len(places[r.doc_id])) / size for r in rows.collect()}
        assert decontaminate.drop_leaks(rows, tests).count() == 0


def test_passages_are_sought_in_few_documents_at_a_time():
    sizes = [0, 1, passages.BATCH_ROWS, 2 * passages.BATCH_ROWS + 3]
    batches = [pa.RecordBatch.from_pydict({"doc_id": range(n)}) for n in sizes]
    small = list(passages.small_batches(batches))
    assert max(b.num_rows for b in small) == passages.BATCH_ROWS
    assert [i for b in small for i in b.column(0).to_pylist()] == [i for n in sizes for i in range(n)]


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer

    definition = packing.tokenizer_definition()
    whole = Tokenizer.from_str(definition)
    rows = packing.packed_documents(docs, definition).collect()
    sequences, pieces = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
    for i, t in texts.items():
        ids = np.array([*whole.encode(t.decode(), add_special_tokens=False).ids, 2], np.uint16).tobytes()
        assert b"".join(p for _, p in sorted(pieces[i])) == ids
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.WINDOW


def test_common_words_get_their_ids_without_a_full_encoding():
    encoder = packing.WordTokenizer(packing.tokenizer_definition())
    full = encoder.tokenizer
    letters = [c for c in map(chr, range(33, 0x2100)) if packing.COMMON.fullmatch(c)]
    common = [*letters, *(f"{a}{b}{a}" for a, b in zip(letters, letters[7:])), "We'll", "IT'S,", "d'été", "x²y½", "a_b__1", "İstanbul"]
    other = ["ΣΑΣ", "e\u0301", "你好。", "a\u00a0b", "x<|endoftext|>y"]

    def ids(words):
        return [np.array(e.ids, np.uint16).tobytes() for e in full.encode_batch(words, add_special_tokens=False)]

    assert encoder.encode_words([*common, *other]) == ids([*common, *other])
    assert encoder.encode_words([*common, *other[:-1]]) == ids([*common, *other[:-1]])
    encoder.tokenizer = None
    assert encoder.encode([" ".join(common).encode()]) == [b"".join(ids(common)) + np.uint16(packing.END_OF_TEXT).tobytes()]


def test_packing_keeps_documents_with_null_and_repeated_ids(spark):
    draw = random.Random(4)
    rows = [(i, sentence(draw, n)) for i, n in [(None, 40), (None, 3000), (7, 90), (7, 90), (7, 2500), (8, 10)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    definition = packing.tokenizer_definition()
    want = collections.Counter()
    for r in packing.tokenise(docs, definition).collect():
        want[r.doc_id] += r.n_tokens
    got, sequences = collections.Counter(), collections.defaultdict(list)
    for r in packing.packed_documents(docs, definition).collect():
        got[r.doc_id] += len(r.ids) // 2
        sequences[r.sequence_id].append((r.offset, r.length))
    assert got == want
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(p[1] for p in parts[:k]) for k in range(len(parts))]


def test_least_squares_recovers_a_non_negative_mix():
    draw = np.random.default_rng(1)
    a, x = draw.random((12, 40)), np.zeros(40)
    x[[3, 9, 20]] = 4, 1, 7
    found = packing.least_squares(a, a @ x)
    assert (found >= 0).all() and np.allclose(a @ found, a @ x, atol=1e-6)


def test_embedding_links_match_all_pairs(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(40, 16))
    x = np.concatenate([centres, centres[:20] + draw.normal(size=(20, 16)) * 0.1, centres[:5], np.repeat(centres[:1], 30, 0) + draw.normal(size=(30, 16)) * 0.05]).astype(np.float32).astype(float)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = [(a, b) for a, b in np.argwhere(unit @ unit.T >= 0.95).tolist() if a < b]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate(x.tolist() + odd)]
    want, n = groups_of([r[0] for r in rows], near), collections.Counter(v for pair in near for v in pair)
    got = embeddings.near_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (n[i], c, c == i) for i, c in want.items()}


def test_embedding_tasks_hold_a_bounded_part(spark, monkeypatch):
    """Many small parts find the same links as few large ones, and no row holds a whole graph."""
    monkeypatch.setattr(embeddings, "PART_VALUES", 16 * 10)
    longest = []
    stored = embeddings.stored
    monkeypatch.setattr(embeddings, "stored", lambda df: [out := stored(df), "piece" in df.columns and longest.append(out.selectExpr("max(length(piece))", "count(distinct shard)").first())][0])
    test_embedding_links_match_all_pairs(spark)
    assert longest[0][0] <= embeddings.PIECE_BYTES and longest[0][1] > embeddings.LEAST_SHARDS


@pytest.mark.parametrize("asking", [0, 600])
def test_the_audit_widens_the_beam_of_a_weak_graph(asking):
    """Also where hardly any of the vectors that ask have a link in the shard."""
    draw = np.random.default_rng(4)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    x = unit(draw.normal(size=(8000, 24)))
    near = unit(x[:600] + draw.normal(size=(600, 24)) * 0.04)
    graph, ids = SmallWorld(x, neighbours=4, beam=8), np.arange(len(x))
    recall = lambda beam: np.isin(np.arange(600) * len(x) + ids[:600], np.ravel_multi_index(embeddings.search_shard(graph, x, near, 0.95, beam), (600, len(x)))).mean()
    beam = embeddings.audited_beam(graph, ids, len(x) + np.arange(asking), near[:asking], 0.95)
    assert recall(embeddings.BEAM) < 0.95 <= recall(beam)


def test_lstm_gradients():
    draw = np.random.default_rng(0)
    model = BiLstm(5, 3)
    x, mask = padded([draw.normal(size=(k, 5)) for k in (4, 2, 3)])
    y = (draw.random(mask.shape) < 0.5) * 1.0
    loss = lambda p: -(mask * (y * np.log(p) + (1 - y) * np.log(1 - p))).sum() / mask.sum()
    for name, slope in model.gradients(x, mask, y).items():
        at = tuple(draw.integers(0, n) for n in slope.shape)
        ends = []
        for step in (1e-5, -2e-5):
            model.p[name][at] += step
            ends.append(loss(model.score(x, mask)))
        model.p[name][at] += 1e-5
        assert abs((ends[0] - ends[1]) / 2e-5 - slope[at]) < 1e-6


def test_article_text(spark):
    page = """<html><title>T</title><body><div id="top"><a href=/>Home</a></div><div class="cookie-notice">We use cookies.</div><div class="article-body">
      <h1>News &amp; more</h1><p>It was a long   day in the city.<p>Short.<form><label>Email</label></form><p>Then the night came.</div>
      <section class="comments"><p>I like this article a lot.</p></section><footer>2020</footer><script>if (a < b) "<p>no</p>"</script>"""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p class='open")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in articles.extract(pages, articles.train(pages)).collect()}
    want = "News & more It was a long day in the city. Short. Then the night came."
    assert got == {1: (want, len(want)), 2: ("", 0), 3: ("", 0), 4: ("", 0)}


def test_languages_and_rejection(spark):
    draw = random.Random(8)
    rows = [(i, sentence(draw, 30, ("abcde", "vwxyz")[i % 2]), ("aa", "vv")[i % 2]) for i in range(200)] + [(900 + i, t, None) for i, t in enumerate(ODD_TEXTS + ["123 !", "жук"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id % 4 != 2"))
    got = {r.doc_id: r for r in language.identify(docs, model, 0.0).collect()}
    assert len(got) == len(rows) and all(got[i].lang_pred == lang for i, _, lang in rows[2:200:4])
    assert [got[i].lang_pred for i in (900, 901, 902, 907)] == ["und"] * 4 and got[908].lang_pred in ("aa", "vv")
    assert language.identify(docs.where("doc_id = 908"), model, 0.1).first().lang_pred == "und"
    assert {r.lang_pred for r in language.identify(docs, language.train(docs.limit(0))).collect()} == {"und"}


def test_quality_is_learned(spark):
    draw = random.Random(9)
    rows = [(i, sentence(draw, 80) if i % 4 else " ".join([sentence(draw, 1)] * 80)) for i in range(400)] + [(900 + i, t) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(5000, None)], "doc_id long, quality int")
    model = quality.train(docs, labels.where("doc_id % 5 != 0"))
    got = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    assert len(got) == len(rows) and all((got[i] >= 0.5) == (i % 4 > 0) for i in range(0, 400, 5))
    assert {r.score for r in quality.score(docs, quality.train(docs, labels.limit(0))).collect()} == {0.5}
