"""Jobs compared with DuckDB statements that state their results independently."""

import math

import duckdb
import pytest

from tidings.plans import changelog, crawl, feed, store, trends

TABLES = ["feed_messages", "trend_changelog", "stored_articles", "stored_occurrences", "news_sites", "listing_pages"]

CASES = [
    (trends.word_trends, trends.WORD_TRENDS_SQL),
    (trends.hourly_word_trends, trends.HOURLY_WORD_TRENDS_SQL),
    (trends.daily_word_counts, trends.DAILY_WORD_COUNTS_SQL),
    (trends.word_article_mentions, trends.WORD_ARTICLE_MENTIONS_SQL),
    (trends.cross_site_words_hourly, trends.CROSS_SITE_WORDS_HOURLY_SQL),
    (changelog.current_trend_counts, changelog.CURRENT_TREND_COUNTS_SQL),
    (changelog.changelog_audit, changelog.CHANGELOG_AUDIT_SQL),
    (changelog.changelog_daily_totals, changelog.CHANGELOG_DAILY_TOTALS_SQL),
    (feed.topic_message_counts, feed.TOPIC_MESSAGE_COUNTS_SQL),
    (feed.message_duplication_report, feed.MESSAGE_DUPLICATION_REPORT_SQL),
    (store.orphan_occurrences, store.ORPHAN_OCCURRENCES_SQL),
    (store.stored_daily_word_counts, store.STORED_DAILY_WORD_COUNTS_SQL),
    (store.build_websites, store.BUILD_WEBSITES_SQL),
    (crawl.crawl_health, crawl.CRAWL_HEALTH_SQL),
]


def duck(base):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def normalize(value):
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        value = value.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray)):
        value = bytes(value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    return value


def rows_of(records):
    return sorted((tuple(normalize(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    got_df = job(spark, base)
    cols = got_df.columns
    got = rows_of(got_df.collect())
    cur = duck(base).execute(sql)
    assert [d[0] for d in cur.description] == cols
    want = rows_of(cur.fetchall())
    assert len(got) == len(want)
    assert got == want
