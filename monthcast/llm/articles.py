"""Main text of web pages: a recurrent network labels each text block as article or surroundings.

The network sees the element path and hashed words of every block and, from both sides, the whole page. It learns
from layouts drawn at random around texts of the pages themselves, so that no page needs a label.
"""

from __future__ import annotations

import random
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm.blocks import text_blocks
from monthcast.llm.recurrent import BiLstm, padded

MAX_TRAINING_PAGES = 200
DRAWN_PAGES = 800
PATH_SIZE, WORD_SIZE, SHAPE_SIZE = 128, 32, 6

#: Containers that usually hold the article.
ARTICLE = """article|main|main role=main|div id=content|div class=content|div class=post|div class=article-body|div class=entry-content|section class=story|div id=main|div class=text
div class=post-body|section id=article|div itemprop=articleBody class=body""".replace("\n", "|").split("|")
#: Containers of what surrounds an article: menus, notices, adverts, forms, comments and the like.
AROUND = """nav|header|footer|aside|form|div class=ad|div class=ads|div class=advert|div class=advertisement|div class=banner|div class=promo|div class=sponsored|div id=sidebar|div class=sidebar
div class=widget|div class=menu|ul class=menu|div id=nav|div class=navigation|div class=navbar|div class=breadcrumb|div id=header|div class=header|div class=site-header|div id=footer|div class=footer
div class=cookie-notice|div class=cookie-banner|div class=cookies|div class=consent|div class=notice|div class=alert|div class=popup|div class=modal|div class=newsletter|div class=subscribe|div class=signup
div class=login|div class=search|div class=share|div class=social|div class=related|div class=recommended|div class=more|div class=tags|div class=pagination|div class=copyright|div class=legal
section class=comments|div id=comments|div class=comment|ol class=comment-list|div id=disqus|div class=reply|div class=replies""".replace("\n", "|").split("|")
#: Elements of running text, with how often each is drawn.
TEXT_ELEMENTS = ["p"] * 12 + ["h2"] * 2 + ["h3", "li", "blockquote", "pre", "td", "dd", "figcaption", "div"]


def features(blocks: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray:
    """One row a block: hashed names of its path, hashed words, and the shape of its text."""
    x = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + SHAPE_SIZE))
    for row, (path, text, linked) in zip(x, blocks):
        for name in path:
            row[crc32(name.encode()) % PATH_SIZE] = 1
        words = text.lower().split()
        slots = np.fromiter((crc32(w.encode("utf-8", "replace")) for w in words), np.int64, len(words)) % WORD_SIZE
        row[PATH_SIZE : PATH_SIZE + WORD_SIZE] = np.bincount(slots, minlength=WORD_SIZE) / len(words)
        row[-SHAPE_SIZE:] = np.log1p(len(words)) / 4, linked / len(text), text[-1] in ".!?", len(words) < 4, sum(map(str.isdigit, text)) / len(text), 1
    return x


def draw_page(texts: list[str], draw: random.Random) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels (1: article) of a page with a random layout around the given texts."""
    marked, article = [], "\ue000"  # a private character marks article text until the labels are read

    def element(spec: str, inner: str) -> str:
        tag, *attributes = spec.split(" ")
        quoted = " ".join('{}="{}"'.format(*a.split("=")) for a in attributes)
        return f"<{tag} {quoted}>{inner}</{tag}>"

    def some(most: int) -> str:
        words = draw.choice(texts).split()
        at = draw.randrange(len(words))
        return " ".join(words[at : at + draw.randint(1, most)]).replace("<", " ").replace("&", " ")

    def around() -> str:
        kind = draw.random()
        if kind < 0.4:
            inner = "<ul>" + "".join(f"<li><a href='/'>{some(3)}</a></li>" for _ in range(draw.randint(1, 7))) + "</ul>"
        elif kind < 0.6:
            inner = some(20)
        else:
            inner = "".join(f"<{t}>{some(60)}</{t}>" for t in draw.choices(TEXT_ELEMENTS, k=draw.randint(1, 4)))
        return element(draw.choice(AROUND), inner)

    body = f"<h1>{article}{some(12)}</h1>" if draw.random() < 0.8 else ""
    for tag in draw.choices(TEXT_ELEMENTS, k=draw.choice([1, 2, 4, 8, 16, 24])):
        body += f"<{tag}>{article}{some(draw.choice([2, 10, 80]))}</{tag}>"
        if draw.random() < 0.04:
            body += around()
    body = element(draw.choice(ARTICLE), body) if draw.random() < 0.9 else body
    if draw.random() < 0.3:
        body = element(draw.choice(["div", "div class=container", "div id=page", "div class=wrapper", "main"]), around() * (draw.random() < 0.5) + body + around() * (draw.random() < 0.5))
    page = "".join(around() for _ in range(draw.randint(0, 4))) + body + "".join(around() for _ in range(draw.randint(0, 4)))
    for path, text, linked in text_blocks(f"<html><body>{page}</body></html>"):
        marked.append(((path, text.replace(article, "") or "-", linked), article in text))
    return features([m[0] for m in marked]), np.array([m[1] for m in marked], float)


def train(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES, seed: int = 11) -> BiLstm:
    """Learn from random layouts around the texts of at most `max_pages` different pages, those with the lowest hashes.

    The hashes are compared first, so that only the chosen pages reach the driver.
    """
    hashed = pages.where("html IS NOT NULL").select(F.xxhash64("html").alias("hash"), "html")
    chosen = [r.hash for r in hashed.select("hash").distinct().orderBy("hash").limit(max_pages).collect()]
    rows = hashed.where(F.col("hash") <= max(chosen)).groupBy("hash").agg(F.min("html").alias("html")).collect() if chosen else []
    texts = [text for r in sorted(rows) for _, text, _ in text_blocks(r.html)] or ["no text"]
    draw = random.Random(seed)
    drawn = sorted((draw_page(texts, draw) for _ in range(DRAWN_PAGES)), key=lambda page: len(page[1]))
    batches = []
    for at in range(0, len(drawn), 32):
        x, mask = padded([p[0] for p in drawn[at : at + 32]])
        batches.append((x, mask, padded([p[1][:, None] for p in drawn[at : at + 32]])[0][:, :, 0]))
    draw.shuffle(batches)
    model = BiLstm(PATH_SIZE + WORD_SIZE + SHAPE_SIZE)
    model.fit(batches)
    return model


def main_texts(pages: list[str | None], model: BiLstm) -> list[str]:
    """The article of each page; empty if no block belongs to one."""
    blocks = [text_blocks(html) for html in pages]
    out, order = [""] * len(pages), sorted((i for i, b in enumerate(blocks) if b), key=lambda i: len(blocks[i]))
    at = 0
    while at < len(order):
        # similar lengths go together, so padding and memory stay small also beside a very long page
        part = order[at : at + max(1, min(256, 20_000 // len(blocks[order[min(at + 255, len(order) - 1)]])))]
        at += len(part)
        for i, scores in zip(part, model.score(*padded([features(blocks[i]) for i in part]))):
            out[i] = " ".join(text for (_, text, _), s in zip(blocks[i], scores) if s >= 0.5)
    return out


def extract(pages: DataFrame, model: BiLstm) -> DataFrame:
    """(page_id, url, text, n_chars) of every page. A null or empty page has an empty text."""

    def run(batches):
        for batch in batches:
            texts = main_texts(batch.column(2).to_pylist(), model)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return extract(pages, train(pages))
