"""Jobs without a SQL statement, checked against plain pandas over the odd tables.

The feed is decoded here with Python's json module, independently of the
Spark decoder, and every expected value is computed by brute force.
"""

import datetime as dt
import json
import math

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tidings.plans import feed as feed_jobs
from tidings.plans import trends

OCC_FIELDS = ["occurrence_id", "word_id", "website_id", "article_id", "timestamp"]


def py_timestamp(text):
    if not isinstance(text, str):
        return None
    try:
        t = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def py_text(v):
    if v is None or isinstance(v, (dict, list)):
        return None if v is None else json.dumps(v, separators=(",", ":"))
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def occurrences(base):
    raw = pq.read_table(f"{base}/feed_messages.parquet").to_pandas()
    raw = raw[raw.topic == "news-occurrences"].drop_duplicates(["topic", "topic_partition", "msg_offset"])
    rows = []
    for r in raw.itertuples():
        try:
            obj = json.loads(r.value.decode("utf-8")) if r.value is not None else None
        except ValueError:
            obj = None
        obj = obj if isinstance(obj, dict) else {}
        rec = {f: py_text(obj.get(f)) for f in OCC_FIELDS[:-1]}
        rec["timestamp"] = py_timestamp(obj.get("timestamp"))
        rec.update(topic_partition=r.topic_partition, msg_offset=r.msg_offset, published_at=r.published_at.tz_localize(None))
        rows.append(rec)
    return pd.DataFrame(rows)


@pytest.fixture(scope="module")
def counts(occurrences):
    c = occurrences.dropna(subset=["timestamp", "word_id"]).copy()
    c["window_start"] = c["timestamp"].dt.floor("10min")
    return c.groupby(["window_start", "word_id"]).size().rename("total").reset_index()


def as_map(df, keys, value):
    return {tuple(k): v for k, v in zip(df[keys].itertuples(index=False, name=None), df[value])}


def spark_map(sdf, keys, value):
    return {tuple(r[k] for k in keys): r[value] for r in sdf.collect()}


def test_word_trends(spark, base, counts):
    got = spark_map(trends.word_trends(spark, base), ["window_start", "word_id"], "total_occurrences")
    assert got == as_map(counts, ["window_start", "word_id"], "total")


def test_top_words_per_window(spark, base, counts):
    c = counts.sort_values(["window_start", "total", "word_id"], ascending=[True, False, True])
    c["rank"] = c.groupby("window_start").cumcount() + 1
    want = c[c["rank"] <= 10]
    got = spark_map(trends.top_words_per_window(spark, base), ["window_start", "rank"], "word_id")
    assert got == as_map(want, ["window_start", "rank"], "word_id")


def test_rising_words(spark, base, counts):
    lookup = as_map(counts, ["window_start", "word_id"], "total")
    want = {
        (w, word): total - lookup.get((w - dt.timedelta(minutes=10), word), 0)
        for (w, word), total in lookup.items()
    }
    got = spark_map(trends.rising_words(spark, base), ["window_start", "word_id"], "delta")
    assert got == want


def test_word_burst_alerts(spark, base, counts):
    lookup = as_map(counts, ["window_start", "word_id"], "total")
    want = {}
    for (w, word), total in lookup.items():
        base_mean = sum(lookup.get((w - dt.timedelta(minutes=10 * i), word), 0) for i in range(1, 7)) / 6
        if total >= 5 and total >= 3 * base_mean:
            want[(w, word)] = base_mean
    got = spark_map(trends.word_burst_alerts(spark, base), ["window_start", "word_id"], "baseline")
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k]) for k in want)


def test_word_series_filled(spark, base, counts):
    totals = counts.groupby("word_id")["total"].sum().reset_index()
    top = totals.sort_values(["total", "word_id"], ascending=[False, True]).head(20)["word_id"].tolist()
    windows = pd.date_range(counts.window_start.min(), counts.window_start.max(), freq="10min")
    lookup = as_map(counts, ["window_start", "word_id"], "total")
    want = {(word, w.to_pydatetime()): lookup.get((w, word), 0) for word in top for w in windows}
    got = spark_map(trends.word_series_filled(spark, base), ["word_id", "window_start"], "total_occurrences")
    assert got == want


def test_first_seen_trends(spark, base, occurrences):
    valid = occurrences.dropna(subset=OCC_FIELDS)
    first = valid.sort_values(["published_at", "topic_partition", "msg_offset"]).drop_duplicates("occurrence_id")
    first = first.assign(window_start=first["timestamp"].dt.floor("10min"))
    want = first.groupby(["window_start", "word_id"]).size().rename("n").reset_index()
    got = spark_map(trends.first_seen_trends(spark, base), ["window_start", "word_id"], "first_seen")
    assert got == as_map(want, ["window_start", "word_id"], "n")
    assert sum(got.values()) == valid["occurrence_id"].nunique()


def test_dedup_occurrence_messages(spark, base, occurrences):
    valid = occurrences.dropna(subset=OCC_FIELDS)
    first = valid.sort_values(["timestamp", "word_id", "website_id", "article_id"]).drop_duplicates("occurrence_id")
    got = spark_map(feed_jobs.dedup_occurrence_messages(spark, base), ["occurrence_id"], "timestamp")
    assert got == as_map(first, ["occurrence_id"], "timestamp")


def test_daily_word_counts(spark, base, occurrences):
    c = occurrences.dropna(subset=["timestamp", "word_id"]).copy()
    c["day"] = c["timestamp"].dt.date
    want = c.groupby(["day", "word_id"]).agg(n=("word_id", "size"), a=("article_id", "nunique"), s=("website_id", "nunique")).reset_index()
    got = {
        (r.day, r.word_id): (r.occurrences, r.articles, r.sites)
        for r in trends.daily_word_counts(spark, base).collect()
    }
    assert got == {(r.day, r.word_id): (r.n, r.a, r.s) for r in want.itertuples()}


def test_approximate_jobs_stay_within_their_bounds(spark, base, occurrences):
    c = occurrences.dropna(subset=["timestamp", "word_id"]).copy()
    c["hour"] = c["timestamp"].dt.floor("h")
    exact = c.groupby("hour")["word_id"].nunique()
    for r in trends.approx_distinct_words_hourly(spark, base).collect():
        assert abs(r.approx_words - exact[pd.Timestamp(r.hour_start)]) <= 0.05 * exact[pd.Timestamp(r.hour_start)]
    c["day"] = c["timestamp"].dt.date
    per_word = c.groupby(["day", "word_id"]).size()
    for r in trends.approx_word_count_percentiles(spark, base).collect():
        values = sorted(per_word[r.day].tolist())
        n = len(values)
        assert r.words == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1e-9
    day_total = c.groupby("day").size()
    hitters = {(r.day, r.word_id): r.approx_occurrences for r in trends.heavy_hitter_words(spark, base).collect()}
    for (day, word), count in per_word.items():
        if count > 0.011 * day_total[day]:
            assert hitters.get((day, word)) is not None
        if count < 0.009 * day_total[day]:
            assert (day, word) not in hitters
    for (day, word), approx in hitters.items():
        assert per_word[(day, word)] - 0.001 * day_total[day] <= approx <= per_word[(day, word)]
