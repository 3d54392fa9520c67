"""Token alignment against whole-text encodings and a plain walk over both token lists."""

import collections
import hashlib
import os
import random

import pytest

from monthcast.llm import alignment

# Made-up texts: odd white space, other scripts, and strings that tokenizers treat as special.
ODD = [
    None, "", " ", "\n", "a  b", " lead", "trail ", "x\ty", "a b\n c", "a b c\x1cd e", "tab \t tab", "a▁b c", "plain a▁b", "日本 語です 日本", "é à  ü",
    "<|endoftext|> <s> </s> <unk> <0x41>", "don't we'll  it's", "ab" * 400 + " z", "word " * 300 + "end", "1234567 89,10.5", "🙂 ok 🙂🙂",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


# Byte-level vocabularies write printable Latin-1 characters as themselves and count up from 256 for the other bytes.
PRINTABLE = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
BYTES = {chr(b): b for b in PRINTABLE} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}


def decoded(token):
    return bytes(BYTES[c] for c in token)


def plain_alignment(texts, folder):
    """Groups and links of each text, token by token, with the tokenizers' own encodings of the whole text."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    bytes_a = {i: decoded(t) for t, i in first.get_vocab(with_added_tokens=False).items() if "<|" not in t}
    out = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        pieces = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if text and b"".join(pieces) != b" " + text.encode():
            a, b, pieces = [], [], []
        ends = [set(), set()]
        spans = []
        for side, parts in enumerate(([bytes_a[i] for i in a], pieces)):
            at, own = 0, []
            for part in parts:
                own.append((at, at + len(part)))
                at += len(part)
                ends[side].add(at)
            spans.append(own)
        groups, start = [], 0
        for end in sorted(ends[0] & ends[1]):
            groups.append([[i for i, (s, e) in zip(ids, own) if start < e <= end] for ids, own in zip((a, b), spans)])
            start = end
        links, k = [], 0
        for i, (s, e) in zip(a, spans[0]):
            while k < len(b) and spans[1][k][1] <= s:
                k += 1
            j = k
            while j < len(b) and spans[1][j][0] < e:
                links.append((i, b[j]))
                j += 1
        out.append((len(a), len(b), groups, links))
    return out


def test_links_equal_a_plain_walk_over_both_token_lists(spark, files):
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdenorst", k=draw.randint(1, 9))) for _ in range(150)]
    texts = ODD + [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(80)] + ["same text twice"] * 2
    docs = spark.createDataFrame([(k // 2, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, block int").repartition(5)
    got = collections.Counter(map(tuple, alignment.document_alignment_of(docs, files).collect()))

    plain = plain_alignment(texts, files)
    counts = collections.Counter(link for *_, links in plain for link in set(links))
    best = collections.defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    want = collections.Counter()
    for k, (n_a, n_b, groups, links) in enumerate(plain):
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        sha = hashlib.sha256(written.encode()).hexdigest() if written else ""
        n = [counts[link] for link in links]
        want[k // 2, n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[0]] for x in links), sum(n), sha] += 1
    assert got == want


def test_small_blocks_and_a_full_word_memory_change_nothing(files, monkeypatch):
    import pyarrow as pa

    def aligned():
        aligner = alignment.Aligner(*alignment.read_tokenizers(files))
        batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(ODD))), "text": ODD})
        return [(*counts, groups) for block in alignment.blocks_of([batch]) for counts, groups in zip(*aligner.align([t for _, t in block])[:2])]

    want = list(map(str, aligned()))
    monkeypatch.setattr(alignment, "BLOCK_CHARS", 50)
    monkeypatch.setattr(alignment, "CACHED_CHARS", 20)
    assert list(map(str, aligned())) == want


def test_empty_table(spark, files):
    assert alignment.document_alignment_of(spark.createDataFrame([], "doc_id long, text string"), files).count() == 0
