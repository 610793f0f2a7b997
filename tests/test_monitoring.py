"""Layout drift, word sketches and orphan occurrences against plain computations."""

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tidings.operators.drift import falling_yields
from tidings.plans import crawl, trends
from tidings.plans.feed import decode_feed, quarantine_invalid_messages

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/odd"


def test_a_lasting_fall_is_reported_with_its_start(spark):
    """Made-up runs: a lasting fall, one bad run, a fall that recovers and returns, too few runs."""
    start = dt.datetime(2026, 10, 5)
    yields = {
        "lasting": [10] * 8 + [2] * 6,
        "one bad run": [10] * 6 + [0] + [10] * 6,
        "twice": [10] * 6 + [0] * 3 + [10] * 5 + [0] * 3,
        "short": [10, 0, 0, 0],
        "empty": [0] * 12,
    }
    rows = [(s, k, start + k * HOUR, float(x)) for s, xs in yields.items() for k, x in enumerate(xs)]
    frame = spark.createDataFrame(rows[::-1], "site string, run_id long, started_at timestamp, titles_per_page double")
    got = {(r.site, (r.changed_from - start) // HOUR, (r.flagged_at - start) // HOUR) for r in falling_yields(frame).collect()}
    assert got == {("lasting", 8, 11), ("twice", 6, 8), ("twice", 14, 16)}


def test_changed_markup_is_found_in_pages(spark, scratch):
    """Made-up pages: one site's cards change their markup after run 7."""
    card = "<article><div><div><a href='/x'><div><{0}>Title</{0}></div></a></div></div></article>"
    at = dt.datetime(2026, 10, 5)
    pages = [
        (k * 2 + s, k, site, "u", at + k * HOUR, 200, f"<html><body>{card.format('h3' if s and k > 7 else 'h2') * 5}</body></html>")
        for k in range(14)
        for s, site in enumerate(("steady", "changed"))
    ]
    schema = "page_id long, run_id long, site string, url string, fetched_at timestamp, status int, html string"
    spark.createDataFrame(pages + pages[:3] + [(99, 9, "steady", "u", at, 503, None)], schema).write.parquet(f"{scratch}/run_pages.parquet")
    sites = [("steady", "article_block"), ("changed", "article_block")]
    spark.createDataFrame(sites, "site string, layout string").write.parquet(f"{scratch}/news_sites.parquet")
    assert [tuple(r) for r in crawl.layout_drift(spark, scratch).collect()] == [("changed", at + 8 * HOUR, at + 10 * HOUR)]


def test_sketches_are_close_to_exact_counts(spark, base):
    words = defaultdict(set)
    for r in decode_feed(spark, base).where("topic = 'news-occurrences' and timestamp is not null and word_id is not null").collect():
        words[r.timestamp.replace(minute=0, second=0, microsecond=0)].add(r.word_id)
    got = {r.hour_start: (r.words_24h, r.words_7d) for r in trends.trend_sketches(spark, base).collect()}
    assert got.keys() == words.keys()
    for hour, estimates in got.items():
        for span, estimate in zip((24, 168), estimates):
            exact = len(set().union(*(words.get(hour - k * HOUR, ()) for k in range(span))))
            assert abs(estimate - exact) <= 0.05 * exact
