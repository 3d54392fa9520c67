"""States of the panel at past moments, and labelled blocks of news pages."""

import datetime as dt

from conftest import rows_of
from pyspark.sql import functions as F

from monthcast.operators import panel as P
from monthcast.plans import articles as A
from monthcast.plans import queries as Q
from monthcast.sources import tables as T
from monthcast.sources.pages import text_blocks


def test_any_past_panel_can_be_restored(spark, data_dir):
    root = f"{data_dir}/odd"
    states, raw = Q.panel_history(spark, root).cache(), T.listing_rows(spark, root).cache()
    columns = ["Game", "ds", "Rank", "Avg_viewers", "Peak_viewers", "Avg_viewer_ratio", "Hours_watched", "Hours_streamed"]
    moments = sorted(r[0] for r in raw.select("loaded_at").distinct().collect())
    for moment in (moments[0], moments[len(moments) // 2], moments[-1]):
        then = states.where((F.col("valid_from") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))))
        assert rows_of(then.collect(), columns) == rows_of(P.build_monthly_panel(raw.where(F.col("loaded_at") <= F.lit(moment))).collect(), columns)
    assert states.where("valid_to IS NULL").count() == P.build_monthly_panel(raw).count()
    assert states.count() == states.select("Game", "ds", "valid_from").distinct().count()


# A made-up page: menu, text between line breaks, a quote of it among the comments.
PAGE = """<html><head><title>No text</title><style>p {}</style></head><body><ul><li>Home<li>Games</ul><h1>Big&nbsp;news</h1>
<div>First <b>line</b> &amp; more<br>Second<!-- not text --> line<br/>Same</div><script>var x = "<p>no</p>";</script>
<p>Same<p>Second line</body></html>"""


def test_blocks_follow_the_page():
    assert text_blocks(PAGE) == (["Home", "Games", "Big news", "First line & more", "Second line", "Same", "Same", "Second line"], False)
    assert text_blocks("<ARTICLE>a</ARTICLE> b &#233; <img src=x> c") == (["a", "b é", "c"], True)
    assert text_blocks(None) == ([], False) and text_blocks("plain < text") == (["plain < text"], False)


def test_blocks_are_marked_by_the_latest_feed_text(spark):
    t = dt.datetime(2025, 1, 1)
    pages = [(1, "http://a/x?ref=home", t, PAGE), (2, "http://a/y#top", t, PAGE), (3, "http://a/z", t, PAGE)]
    feed = [
        (1, "http://a/x", t, "Old", "Home"), (2, "http://a/x#f", t + dt.timedelta(1), "Big news", "First line & more\n\n Second  line\nSame"),
        (3, "http://a/x", t + dt.timedelta(2), "Later", None), (4, "http://a/y", t, "Title only", None),
    ]
    got = A.label_articles(
        spark.createDataFrame(pages, "snapshot_id long, url string, fetched_at timestamp, html string"),
        spark.createDataFrame(feed, "entry_id long, link string, published_at timestamp, title string, body string"),
    )
    assert [(r.snapshot_id, r.block, r.part) for r in got.orderBy("snapshot_id", "block").collect()] == [
        (1, k, part) for k, part in enumerate(["other", "other", "title", "main", "main", "main", "other", "other"], 1)
    ]


def test_most_feed_lines_are_found_on_their_pages(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = {r.part: r["count"] for r in A.article_labels(spark, root).groupBy("part").count().collect()}
    assert got["main"] > 0 and got["title"] > 0 and got["other"] > 0
