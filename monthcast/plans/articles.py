"""Saved news pages with their main text marked, by what the sites' own feeds sent out."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.pages import one_line, text_blocks
from ..sources.tables import read_table

LABELS = "snapshot_id bigint, block int, text string, part string, has_article boolean"


def address(url: Column) -> Column:
    """An address without its query string and fragment."""
    return F.regexp_extract(url, r"^[^?#]*", 0)


def parts_of(blocks: list[str], title: str | None, body: str) -> list[str]:
    """'main', 'title' or 'other' for each block. A line of the body marks as many equal blocks as it occurs, the first ones."""
    left = Counter(filter(None, map(one_line, body.split("\n"))))
    title, out = one_line(title or ""), []
    for block in blocks:
        if left[block] > 0:
            left[block] -= 1
            out.append("main")
        else:
            out.append("title" if block == title else "other")
    return out


def _labelled(batches):
    for pages in batches:
        rows = []
        for page in pages.itertuples(index=False):
            blocks, has_article = text_blocks(page.html)
            parts = parts_of(blocks, page.title, page.body)
            rows += [(page.snapshot_id, k, text, part, has_article) for k, (text, part) in enumerate(zip(blocks, parts), 1)]
        yield pd.DataFrame(rows, columns=["snapshot_id", "block", "text", "part", "has_article"])


def label_articles(pages: DataFrame, feed: DataFrame) -> DataFrame:
    """(snapshot_id, block, text, part, has_article) for every text block of the pages whose article a feed sent with its text.

    Of several entries for one address, the latest published one with a text counts.
    """
    entries = feed.where("body IS NOT NULL").groupBy(address(F.col("link")).alias("address")).agg(
        F.max_by(F.struct("title", "body"), F.struct("published_at", "entry_id")).alias("e")
    )
    known = pages.select("snapshot_id", "html", address(F.col("url")).alias("address")).join(entries, "address")
    return known.select("snapshot_id", "html", "e.title", "e.body").mapInPandas(_labelled, LABELS)


def article_labels(spark: SparkSession, root: str) -> DataFrame:
    """Text blocks of the saved news pages, marked as main text, title or other."""
    return label_articles(read_table(spark, root, "article_pages"), read_table(spark, root, "article_feed"))
