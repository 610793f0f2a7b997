"""Jobs over the stored (warehouse) tables and record building from text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions import keys, text
from tidings.functions.time import day_of
from tidings.plans.common import article_messages, feed, site_ids, table
from tidings.plans.feed import new_articles
from tidings.schemas import ARTICLES_TOPIC, OCCURRENCES_TOPIC, TOPIC_FIELDS
from tidings.session import new_run_dir
from tidings.sources.publish import publish, record_messages


def orphan_occurrences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored occurrences whose article never reached the article table."""
    occ = table(spark, base_dir, "stored_occurrences")
    arts = table(spark, base_dir, "stored_articles").select("article_id")
    return occ.join(arts, "article_id", "left_anti").select(
        "occurrence_id", "word_id", "website_id", "article_id", "timestamp"
    )


# DuckDB statement computing orphan_occurrences over the stored tables.
ORPHAN_OCCURRENCES_SQL = """
SELECT o.occurrence_id, o.word_id, o.website_id, o.article_id, o."timestamp"
FROM stored_occurrences o ANTI JOIN stored_articles a ON o.article_id = a.article_id
"""


def stored_daily_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and word of the stored occurrences: articles (rows) and distinct sites."""
    return (
        table(spark, base_dir, "stored_occurrences")
        .groupBy(day_of("timestamp").alias("day"), "word_id")
        .agg(F.count(F.lit(1)).alias("articles"), F.count_distinct("website_id").alias("sites"))
    )


# DuckDB statement computing stored_daily_word_counts over stored_occurrences.
STORED_DAILY_WORD_COUNTS_SQL = """
SELECT CAST("timestamp" AS DATE) AS day, word_id, count(*) AS articles, count(DISTINCT website_id) AS sites
FROM stored_occurrences GROUP BY ALL
"""


def normalize_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "stored_articles").select(
        "article_id", text.normalize_title("article_title").alias("normalized_title")
    )


def tokenize_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "stored_articles").select(
        "article_id", text.tokenize_title("article_title").alias("tokens")
    )


def word_records(articles: DataFrame) -> DataFrame:
    """One word record per title token: ``article_id, position, word_id, word_text``."""
    exploded = articles.select(
        "article_id", F.posexplode(text.tokenize_title("article_title")).alias("_pos", "word_text")
    )
    return exploded.select(
        "article_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        keys.word_id("word_text").alias("word_id"),
        "word_text",
    )


def build_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_records(table(spark, base_dir, "stored_articles"))


def build_websites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Website records of the crawl profiles, keyed by the base URL (never the fetch host)."""
    return site_ids(spark, base_dir)


# DuckDB statement computing build_websites over news_sites.
BUILD_WEBSITES_SQL = """
WITH h AS (SELECT website_name, website_url, sha256('website:' || website_url) AS x FROM news_sites)
SELECT substr(x, 1, 8) || '-' || substr(x, 9, 4) || '-4' || substr(x, 14, 3) || '-'
       || translate(substr(x, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(x, 18, 3) || '-'
       || substr(x, 21, 12) AS website_id,
       website_name, website_url
FROM h
"""


def occurrence_records(articles: DataFrame, sites: DataFrame) -> DataFrame:
    """Occurrence records rebuilt from article records, one per title token.

    ``articles`` needs ``article_id, website_id, article_title, timestamp`` and
    ``sites`` maps ``website_id`` to ``website_url``.  Repeated tokens keep
    their positions and share one occurrence id.
    """
    joined = articles.join(sites.select("website_id", "website_url"), "website_id")
    exploded = joined.select(
        "*", F.posexplode(text.tokenize_title("article_title")).alias("_pos", "_word")
    )
    return exploded.select(
        *[c for c in articles.columns if c not in ("article_title", "timestamp")],
        (F.col("_pos") + 1).cast("int").alias("position"),
        keys.occurrence_id("_word", "website_url", "article_id").alias("occurrence_id"),
        keys.word_id("_word").alias("word_id"),
        "timestamp",
    )


def occurrences_from_article_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences rebuilt from the article topic, stamped with each message's delivery time."""
    msgs = (
        article_messages(spark, base_dir, ("article_id", "website_id", "article_title"))
        .where(F.col("article_id").isNotNull())
        .select(
            "topic_partition",
            "msg_offset",
            "article_id",
            "website_id",
            "article_title",
            F.col("published_at").alias("timestamp"),
        )
    )
    sites = site_ids(spark, base_dir).dropDuplicates(["website_id"])
    return occurrence_records(msgs, sites).select(
        "topic_partition", "msg_offset", "position", "occurrence_id", "word_id", "website_id", "article_id", "timestamp"
    )


def republish_stored_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill the stream from the store: encode, route, write per topic, read back."""
    target = new_run_dir(spark, "republish")
    records = {
        "article": table(spark, base_dir, "stored_articles").select(*TOPIC_FIELDS[ARTICLES_TOPIC]),
        "occurrence": table(spark, base_dir, "stored_occurrences").select(*TOPIC_FIELDS[OCCURRENCES_TOPIC]),
    }
    publish(record_messages(records), path=target)
    return spark.read.parquet(target).select("topic", F.col("value").cast("string").alias("value"))


def related_words(spark: SparkSession, base_dir: str, least: int = 5) -> DataFrame:
    """Pairs of words that at least ``least`` headlines share, and more than chance would give.

    ``lift`` compares the headlines with both words to what independent words
    would have.  Words in fewer than ``least`` headlines are dropped before any
    pair is made, and pairs are made within one title only.
    """
    stored = table(spark, base_dir, "stored_articles").select("article_id", "article_title")
    added = new_articles(feed(spark, base_dir), stored).select("article_id", "article_title")
    articles = stored.unionByName(added)
    words = articles.select(
        "article_id", F.explode(F.array_distinct(text.tokenize_title("article_title"))).alias("word")
    )
    known = words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    titles = (
        words.join(known, "word")
        .groupBy("article_id")
        .agg(F.sort_array(F.collect_set(F.struct("word", "n"))).alias("words"))
    )
    pairs = titles.select("words", F.posexplode("words").alias("at", "a")).select(
        "a", F.explode(F.expr("slice(words, at + 2, size(words))")).alias("b")
    )
    shared = (
        pairs.groupBy("a", "b").agg(F.count("*").alias("shared_articles")).where(F.col("shared_articles") >= least)
    )
    expected = F.col("a.n") * F.col("b.n")
    found = F.col("shared_articles") * F.col("articles")
    return (
        shared.withColumn("articles", articles.agg(F.count("*")).scalar())
        .where(found > expected)
        .select(
            F.col("a.word").alias("word_a"),
            F.col("b.word").alias("word_b"),
            "shared_articles",
            (found / expected).alias("lift"),
        )
    )
