"""Feed reports checked against plain pandas over the odd tables (decoded with
Python's json module, independently of the Spark decoder)."""

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from itertools import combinations

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tidings.plans import feed as jobs
from tidings.plans import store, trends

FIELDS = {
    "news-websites": ["website_id", "website_name", "website_url"],
    "news-articles": ["article_id", "website_id", "article_title", "article_url"],
    "news-words": ["word_id", "word_text"],
    "news-occurrences": ["occurrence_id", "word_id", "website_id", "article_id", "timestamp"],
}
ALL = sorted({f for fs in FIELDS.values() for f in fs})


def py_value(name, v):
    if v is None:
        return None
    if name == "timestamp":
        if not isinstance(v, str):
            return None
        try:
            t = dt.datetime.fromisoformat(v)
        except ValueError:
            return None
        return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def messages(base):
    raw = pq.read_table(f"{base}/feed_messages.parquet").to_pandas()
    raw = raw[raw.topic.isin(FIELDS)].drop_duplicates(["topic", "topic_partition", "msg_offset"])
    rows = []
    for r in raw.itertuples():
        try:
            obj = json.loads(r.value.decode("utf-8")) if r.value is not None else None
        except ValueError:
            obj = None
        obj = obj if isinstance(obj, dict) else {}
        rec = {f: (py_value(f, obj.get(f)) if f in FIELDS[r.topic] else None) for f in ALL}
        rec.update(topic=r.topic, topic_partition=r.topic_partition, msg_offset=r.msg_offset,
                   published_at=r.published_at.tz_localize(None).to_pydatetime())
        rows.append(rec)
    return pd.DataFrame(rows)


def stored_ids(base):
    return set(pq.read_table(f"{base}/stored_articles.parquet").column("article_id").to_pylist())


def test_crawl_gaps(spark, base, messages):
    web = messages[(messages.topic == "news-websites") & messages.website_id.notna()]
    want = {}
    for site, g in web.groupby("website_id"):
        times = sorted(g.published_at)
        for a, b in zip(times, times[1:]):
            if (b - a).total_seconds() > 7200:
                want[(site, a)] = (b - a).total_seconds() / 3600
    got = {(r.website_id, r.gap_start): r.gap_hours for r in jobs.crawl_gaps(spark, base).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_article_rescrape_stats(spark, base, messages):
    arts = messages[(messages.topic == "news-articles") & messages.article_id.notna()]
    stored = stored_ids(base)
    want = {
        a: (len(g), min(g.published_at), max(g.published_at), a in stored)
        for a, g in arts.groupby("article_id")
    }
    got = {r.article_id: (r.sightings, r.first_seen, r.last_seen, r.stored) for r in jobs.article_rescrape_stats(spark, base).collect()}
    assert got == want


def test_edited_headlines(spark, base, messages):
    arts = messages[(messages.topic == "news-articles") & messages.article_id.notna() & messages.article_title.notna()]
    stored = pq.read_table(f"{base}/stored_articles.parquet").to_pandas().set_index("article_id")["article_title"].to_dict()
    want = {}
    for a, g in arts.groupby("article_id"):
        titles = set(g.article_title)
        if a in stored:
            titles.add(stored[a])
        if len(titles) >= 2:
            first = g.sort_values(["published_at", "topic_partition", "msg_offset"]).iloc[0].article_title
            last_time = g.published_at.max()
            last = g[g.published_at == last_time].sort_values(["topic_partition", "msg_offset"]).iloc[0].article_title
            want[a] = (stored.get(a), len(titles), first, last)
    got = {r.article_id: (r.stored_title, r.distinct_titles, r.first_title, r.last_title) for r in jobs.edited_headlines(spark, base).collect()}
    assert got == want


def test_site_daily_activity(spark, base, messages):
    m = messages[messages.website_id.notna() & messages.topic.isin(["news-websites", "news-articles"])].copy()
    m["day"] = [t.date() for t in m.published_at]
    stored = stored_ids(base)
    want = {}
    for (site, day), g in m.groupby(["website_id", "day"]):
        arts = g[g.topic == "news-articles"]
        distinct = set(arts.article_id.dropna())
        want[(site, day)] = (
            int((g.topic == "news-websites").sum()),
            len(arts),
            len(distinct),
            len(distinct - stored),
        )
    got = {
        (r.website_id, r.day): (r.crawls, r.article_messages, r.distinct_articles, r.unseen_articles)
        for r in jobs.site_daily_activity(spark, base).collect()
    }
    assert got == want


def test_word_dictionary(spark, base, messages):
    words = messages[(messages.topic == "news-words") & messages.word_id.notna() & messages.word_text.notna()]
    want = {
        w: (min(g.word_text, key=lambda t: t.encode("utf-8")), g.word_text.nunique(), len(g), g.published_at.min(), g.published_at.max())
        for w, g in words.groupby("word_id")
    }
    got = {
        r.word_id: (r.word_text, r.texts, r.messages, r.first_published, r.last_published)
        for r in jobs.word_dictionary(spark, base).collect()
    }
    assert got == want


def test_late_delivery_report(spark, base, messages):
    occ = messages[(messages.topic == "news-occurrences") & messages.timestamp.notna()].copy()
    occ["lag"] = [(p - t).total_seconds() for p, t in zip(occ.published_at, occ.timestamp)]
    occ["day"] = [t.date() for t in occ.timestamp]
    want = {d: (len(g), int((g.lag > 3600).sum()), g.lag.max()) for d, g in occ.groupby("day")}
    got = {r.day: (r.messages, r.late, r.max_lag_seconds) for r in jobs.late_delivery_report(spark, base).collect()}
    assert got.keys() == want.keys()
    for d in want:
        assert got[d][:2] == want[d][:2] and abs(got[d][2] - want[d][2]) < 1e-6


def test_feed_orphan_occurrences(spark, base, messages):
    valid_occ = messages[messages.topic == "news-occurrences"].dropna(subset=FIELDS["news-occurrences"])
    valid_art = messages[messages.topic == "news-articles"].dropna(subset=FIELDS["news-articles"])
    known = stored_ids(base) | set(valid_art.article_id)
    orphans = valid_occ[~valid_occ.article_id.isin(known)]
    want = {a: (min(g.website_id), len(g)) for a, g in orphans.groupby("article_id")}
    got = {r.article_id: (r.website_id, r.occurrences) for r in jobs.feed_orphan_occurrences(spark, base).collect()}
    assert got == want


def test_insert_new_articles_then_nothing(spark, base, messages):
    valid = messages[messages.topic == "news-articles"].dropna(subset=FIELDS["news-articles"])
    first = valid.sort_values(["published_at", "topic_partition", "msg_offset"]).drop_duplicates("article_id")
    want = first[~first.article_id.isin(stored_ids(base))]
    got = {r.article_id: r.article_title for r in jobs.insert_new_articles(spark, base).collect()}
    assert got == dict(zip(want.article_id, want.article_title))


def py_id(text):
    import hashlib
    import uuid

    digest = bytearray(hashlib.sha256(text.encode("utf-8")).digest()[:16])
    digest[6] = (digest[6] & 0x0F) | 0x40
    digest[8] = (digest[8] & 0x3F) | 0x80
    return str(uuid.UUID(bytes=bytes(digest)))


def test_verify_content_ids(spark, base, messages):
    sites = pq.read_table(f"{base}/news_sites.parquet").to_pandas()
    site_url = {py_id("website:" + u): u for u in sites.website_url}
    counts = {t: [0, 0] for t in FIELDS}

    def check(topic, stated, computed):
        counts[topic][0] += 1
        counts[topic][1] += int(stated != computed)

    texts = {}
    for r in messages.itertuples():
        if r.topic == "news-websites" and r.website_url is not None:
            check(r.topic, r.website_id, py_id("website:" + r.website_url))
        elif r.topic == "news-articles" and r.website_id in site_url:
            url = r.article_url if r.article_url is not None else "None"
            check(r.topic, r.article_id, py_id(f"article:{site_url[r.website_id]}|{url}"))
        elif r.topic == "news-words" and r.word_text is not None:
            computed = py_id("word:" + r.word_text.strip().lower())
            check(r.topic, r.word_id, computed)
            if r.word_id == computed:
                prev = texts.get(r.word_id)
                if prev is None or r.word_text.encode("utf-8") < prev.encode("utf-8"):
                    texts[r.word_id] = r.word_text
    for r in messages[messages.topic == "news-occurrences"].itertuples():
        if r.word_id in texts and r.website_id in site_url and r.article_id is not None:
            text = f"occurrence:{texts[r.word_id]}|{site_url[r.website_id]}|{r.article_id}"
            check(r.topic, r.occurrence_id, py_id(text))
    got = {r.topic: [r.checked, r.mismatched] for r in jobs.verify_content_ids(spark, base).collect()}
    assert got == counts


def tokens(title):
    return re.sub(r"[^\w\s-]", "", (title or "").strip().lower()).split()


def test_title_quality_report(spark, base, messages):
    arts = messages[(messages.topic == "news-articles") & messages.website_id.notna()]
    want = {}
    for site, g in arts.groupby("website_id"):
        titles = list(g.article_title)
        want[site] = (
            len(g),
            sum(t is None for t in titles),
            int(g.article_url.isna().sum()),
            sum(len(tokens(t)) == 0 for t in titles),
            sum(t is not None and t.strip() != t for t in titles),
            sum(t is not None and len(t) > 200 for t in titles),
        )
    got = {
        r.website_id: (r.messages, r.null_titles, r.null_urls, r.no_tokens, r.padded, r.long_titles)
        for r in jobs.title_quality_report(spark, base).collect()
    }
    assert got == want


def test_quarantine_reasons(spark, base):
    raw = pq.read_table(f"{base}/feed_messages.parquet").to_pandas().drop_duplicates(["topic", "topic_partition", "msg_offset"])
    want = {}
    for r in raw.itertuples():
        key = (r.topic, r.topic_partition, r.msg_offset)
        if r.topic not in FIELDS:
            want[key] = ("unknown_topic", [])
            continue
        if r.value is None:
            want[key] = ("null_value", [])
            continue
        try:
            obj = json.loads(r.value.decode("utf-8"))
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            want[key] = ("unreadable", [])
            continue
        nulls = [f for f in FIELDS[r.topic] if py_value(f, obj.get(f)) is None]
        if nulls:
            want[key] = ("missing_fields", nulls)
    got = {
        (r.topic, r.topic_partition, r.msg_offset): (r.reason, list(r.null_fields))
        for r in jobs.quarantine_invalid_messages(spark, base).collect()
    }
    assert got == want


@pytest.fixture(scope="module")
def crawl_of(messages):
    """The start of a site's latest crawl at or before a time, or None."""
    starts = defaultdict(set)
    for r in messages[(messages.topic == "news-websites") & messages.website_id.notna()].itertuples():
        starts[r.website_id].add(r.published_at)
    return lambda site, time: max((s for s in starts[site] if s <= time), default=None)


def test_headline_lifetimes(spark, base, messages, crawl_of):
    keys = ["website_id", "article_id", "article_title"]
    listed = defaultdict(list)
    for r in messages[messages.topic == "news-articles"].dropna(subset=keys).itertuples():
        if crawl := crawl_of(r.website_id, r.published_at):
            listed[r.website_id, r.article_id, r.article_title].append(crawl)
    want = {
        k: (min(v), max(v), (max(v) - min(v)).total_seconds() / 3600, len(set(v)), len(v), (len(v) - 1) * len(tokens(k[2])))
        for k, v in listed.items()
    }
    rows = [tuple(r) for r in jobs.headline_lifetimes(spark, base).collect()]
    got = {r[:3]: r[3:] for r in rows}
    assert len(got) == len(rows) and got.keys() == want.keys()
    for k, values in want.items():
        assert got[k][:2] + got[k][3:] == values[:2] + values[3:]
        assert got[k][2] == pytest.approx(values[2])


def test_crawl_adjusted_trends(spark, base, messages, crawl_of):
    holders, counted = defaultdict(set), defaultdict(set)
    occurrences = messages[messages.topic == "news-occurrences"]
    for r in occurrences.dropna(subset=["timestamp", "word_id", "website_id"]).itertuples():
        if crawl := crawl_of(r.website_id, r.published_at):
            holders[r.website_id, crawl.date(), r.word_id].add(crawl)
            counted[r.website_id, crawl.date()].add(crawl)
    want = {k: (len(v), len(counted[k[:2]]), len(v) / len(counted[k[:2]])) for k, v in holders.items()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in trends.crawl_adjusted_trends(spark, base).collect()}
    assert got == want


def test_related_words(spark, base, messages):
    valid = messages[messages.topic == "news-articles"].dropna(subset=FIELDS["news-articles"])
    first = valid.sort_values(["published_at", "topic_partition", "msg_offset"]).drop_duplicates("article_id")
    stored = pq.read_table(f"{base}/stored_articles.parquet").column("article_title").to_pylist()
    titles = stored + list(first[~first.article_id.isin(stored_ids(base))].article_title)
    words = [sorted(set(tokens(t)), key=str.encode) for t in titles]
    holding = Counter(w for title in words for w in title)
    shared = Counter(pair for title in words for pair in combinations(title, 2))
    want = {
        (a, b): (n, n * len(titles) / (holding[a] * holding[b]))
        for (a, b), n in shared.items()
        if n >= 5 and n * len(titles) > holding[a] * holding[b]
    }
    got = {(r.word_a, r.word_b): (r.shared_articles, r.lift) for r in store.related_words(spark, base).collect()}
    assert want and got == want
