"""Every row and column of jobs without a SQL statement, computed again in plain
Python over the odd tables."""

import datetime as dt
import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.test_bruteforce_reports import FIELDS, base, messages, py_id, tokens
from tidings.plans import changelog, feed, store, trends
from tidings.schemas import IDENTITY, RECORD_FIELDS

__all__ = ["base", "messages"]
PUBLISH_ORDER = ["published_at", "topic_partition", "msg_offset"]
TEN_MINUTES = dt.timedelta(minutes=10)


def plain(frame, columns):
    """Rows as tuples, with None for missing values."""
    part = frame[list(columns)].astype(object)
    return [tuple(r) for r in part.where(part.notna(), None).itertuples(index=False, name=None)]


def same_rows(df, want):
    assert Counter(tuple(r) for r in df.collect()) == Counter(want)


def stored(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def counted(messages):
    occ = messages[messages.topic == "news-occurrences"].dropna(subset=["timestamp", "word_id"])
    return occ.assign(window=occ.timestamp.dt.floor("10min"), day=occ.timestamp.dt.date)


@pytest.fixture(scope="module")
def texts(messages):
    words = messages[messages.topic == "news-words"].dropna(subset=["word_id", "word_text"])
    return {w: min(g.word_text, key=str.encode) for w, g in words.groupby("word_id")}


@pytest.fixture(scope="module")
def loaded(base, messages):
    """The rows of each table after its load."""
    tables = {}
    for topic, fields in FIELDS.items():
        name = topic.removeprefix("news-")
        order = ["timestamp", "word_id", "website_id", "article_id"] if name == "occurrences" else PUBLISH_ORDER
        valid = messages[messages.topic == topic].dropna(subset=fields).sort_values(order)
        old = stored(base, f"stored_{name}") if name in ("articles", "occurrences") else []
        new = valid.drop_duplicates(fields[0])
        new = new[~new[fields[0]].isin({r[fields[0]] for r in old})]
        rows = [tuple(r[f].replace(tzinfo=None) if f == "timestamp" and r[f] else r[f] for f in fields) for r in old]
        tables[name] = rows + plain(new, fields)
    return tables


def test_decoded_messages(spark, base, messages):
    same_rows(feed.decode_feed(spark, base), plain(messages, [*IDENTITY, "published_at", *RECORD_FIELDS]))


def test_site_word_trends(spark, base, counted):
    names = {py_id("website:" + s["website_url"]): s["website_name"] for s in stored(base, "news_sites")}
    sizes = counted.groupby(["window", "website_id", "word_id"]).size()
    want = [(w, site, names.get(site), word, n) for (w, site, word), n in sizes.items()]
    same_rows(trends.site_word_trends(spark, base), want)


def test_site_top_words_daily(spark, base, counted):
    sizes = counted.groupby(["website_id", "day", "word_id"]).size().rename("n").reset_index()
    sizes = sizes.sort_values(["website_id", "day", "n", "word_id"], ascending=[True, True, False, True])
    sizes["rank"] = sizes.groupby(["website_id", "day"]).cumcount() + 1
    want = plain(sizes[sizes["rank"] <= 5], ["website_id", "day", "rank", "word_id", "n"])
    same_rows(trends.site_top_words_daily(spark, base), want)


def test_new_words_daily(spark, base, counted, texts):
    known = {r["word_id"] for r in stored(base, "stored_occurrences")}
    first = counted.groupby("word_id").timestamp.min()
    want = [(t.date(), w, t, texts.get(w)) for w, t in first.items() if w not in known]
    same_rows(trends.new_words_daily(spark, base), want)


def test_emerging_words(spark, base, counted):
    current = {}
    for r in stored(base, "trend_changelog"):
        key = r["window_start"], r["word_id"]
        current[key] = max(current.get(key, 0), r["total_occurrences"] or 0)
    prior = Counter()
    for (_, word), total in current.items():
        prior[word] += total
    want = []
    for word, n in counted.groupby("word_id").size().items():
        before, now = prior[word] / 28, n / 14
        if n >= 20 and now >= 2 * before:
            want.append((word, n, before, now, now / before if before else None))
    same_rows(trends.emerging_words(spark, base), want)


def test_word_daily_history_has_both_sources(spark, base):
    old = changelog.changelog_daily_totals(spark, base).collect()
    new = trends.daily_word_counts(spark, base).collect()
    want = [(r.day, r.word_id, "changelog", r.daily_total) for r in old]
    want += [(r.day, r.word_id, "feed", r.occurrences) for r in new]
    same_rows(trends.word_daily_history(spark, base), want)


def test_compacted_changelog(spark, base):
    groups = {}
    for r in stored(base, "trend_changelog"):
        start, end = (t and t.replace(tzinfo=None) for t in (r["window_start"], r["window_end"]))
        groups.setdefault((start, r["word_id"]), []).append((end, r["total_occurrences"]))
    want = [
        (start, max(e for e, _ in rows), word, max(n for _, n in rows)) for (start, word), rows in groups.items()
    ]
    same_rows(changelog.compact_trend_changelog(spark, base), want)


def test_title_jobs(spark, base):
    articles = stored(base, "stored_articles")
    normal = [re.sub(r"[^\w\s-]", "", a["article_title"].strip().lower()) for a in articles]
    same_rows(store.normalize_titles(spark, base), [(a["article_id"], t) for a, t in zip(articles, normal, strict=True)])
    words = [
        (a["article_id"], k, py_id("word:" + w), w) for a in articles for k, w in enumerate(tokens(a["article_title"]), 1)
    ]
    same_rows(store.build_words(spark, base), words)


def test_occurrences_from_article_messages(spark, base, messages):
    urls = {py_id("website:" + s["website_url"]): s["website_url"] for s in stored(base, "news_sites")}
    want = []
    for r in messages[messages.topic == "news-articles"].dropna(subset=["article_id"]).itertuples():
        if r.website_id in urls:
            title = r.article_title if isinstance(r.article_title, str) else ""
            for k, word in enumerate(tokens(title), 1):
                occurrence = py_id(f"occurrence:{word}|{urls[r.website_id]}|{r.article_id}")
                ids = occurrence, py_id("word:" + word), r.website_id, r.article_id
                want.append((r.topic_partition, r.msg_offset, k, *ids, r.published_at))
    same_rows(store.occurrences_from_article_messages(spark, base), want)


def test_republished_records_decode_to_the_stored_rows(spark, base):
    want = Counter()
    for name in ("articles", "occurrences"):
        for r in stored(base, f"stored_{name}"):
            if name == "occurrences":
                r["timestamp"] = r["timestamp"].strftime("%Y-%m-%dT%H:%M:%S.%f")
            want[f"news-{name}", tuple(sorted(r.items()))] += 1
    rows = store.republish_stored_records(spark, base).collect()
    assert Counter((r.topic, tuple(sorted(json.loads(r.value).items()))) for r in rows) == want
