"""Jobs that check, decode and summarize the raw message feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions import keys, text
from tidings.functions.time import day_of, seconds_between
from tidings.operators.crawls import crawl_pauses, crawl_starts, long_pauses, with_crawl
from tidings.operators.dedup import first_per_key
from tidings.operators.keyed import absent_rows
from tidings.plans.common import (
    article_messages,
    feed,
    occurrence_messages,
    site_ids,
    table,
    website_messages,
)
from tidings.schemas import (
    ARTICLES_TOPIC,
    IDENTITY,
    KNOWN_TOPICS,
    OCCURRENCES_TOPIC,
    RECORD_FIELDS,
    WEBSITES_TOPIC,
    WORDS_TOPIC,
)
from tidings.session import new_run_dir
from tidings.sources.messages import classify_messages, decode_messages, valid_records
from tidings.streaming.keyed import KeyedTable
from tidings.streaming.loads import keyed_table_for

PUBLISH_ORDER = ["published_at", "topic_partition", "msg_offset"]


def decode_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed records of the four topics, one row per message."""
    return decode_messages(feed(spark, base_dir)).select(*IDENTITY, "published_at", *RECORD_FIELDS)


def quarantine_invalid_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message that cannot be loaded, with the reason and its null fields."""
    return (
        classify_messages(feed(spark, base_dir))
        .where(F.col("reason").isNotNull())
        .select(*IDENTITY, "published_at", "reason", "null_fields")
    )


def dedup_occurrence_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One occurrence per id: earliest timestamp, then smallest word, site and article ids."""
    valid = valid_records(feed(spark, base_dir), OCCURRENCES_TOPIC, distinct=False)
    return first_per_key(
        valid,
        ["occurrence_id"],
        ["timestamp", "word_id", "website_id", "article_id"],
        ["word_id", "website_id", "article_id", "timestamp"],
    )


def new_articles(feed_df: DataFrame, stored: DataFrame) -> DataFrame:
    """Valid article records whose key the article table lacks, earliest-published first."""
    valid = valid_records(feed_df, ARTICLES_TOPIC, distinct=False)
    first = first_per_key(
        valid, ["article_id"], PUBLISH_ORDER, ["website_id", "article_title", "article_url"]
    )
    return absent_rows(first, stored, "article_id")


def insert_new_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the feed's new articles to the article table by key and return them.

    Stored rows are never updated.  The table continues ``stored_articles`` in
    a fresh folder under the shared root.
    """
    articles = keyed_table_for(
        spark,
        ARTICLES_TOPIC,
        f"{new_run_dir(spark, 'insert-articles')}/articles",
        table(spark, base_dir, "stored_articles"),
    )
    return append_new_articles(feed(spark, base_dir), articles, "feed")


def append_new_articles(feed_df: DataFrame, articles: KeyedTable, load: str) -> DataFrame:
    """Append the articles that ``articles`` lacks, as its partition ``load``, and return them."""
    articles.insert_absent(new_articles(feed_df, articles.read()), load, 0)
    inserted = articles.spark.read.schema(articles.schema).parquet(articles.partition_path(load, 0))
    return inserted.select(*articles.schema.fieldNames())


def topic_message_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and partition: rows, messages, null values, offset range and gaps.

    Counted in two aggregates (per message, then per partition) rather than
    with several distinct counts, which would replicate every row.
    """
    per_msg = feed(spark, base_dir).groupBy(*IDENTITY).agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.col("value").isNull().cast("int")).alias("null_value")
    )
    return (
        per_msg.groupBy("topic", "topic_partition")
        .agg(
            F.sum("copies").alias("row_total"),
            F.count(F.lit(1)).alias("messages"),
            F.sum("null_value").cast("long").alias("null_values"),
            F.min("msg_offset").alias("min_offset"),
            F.max("msg_offset").alias("max_offset"),
        )
        .withColumn(
            "missing_offsets", F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")
        )
    )


# DuckDB statement computing topic_message_counts over the feed_messages table.
TOPIC_MESSAGE_COUNTS_SQL = """
SELECT topic, topic_partition, count(*) AS row_total, count(DISTINCT msg_offset) AS messages,
       count(DISTINCT CASE WHEN value IS NULL THEN msg_offset END) AS null_values,
       min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing_offsets
FROM feed_messages GROUP BY topic, topic_partition
"""


def message_duplication_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic: rows, messages, exact repeats, distinct values and null values."""
    # A digest stands for the value, so that no shuffle moves whole messages.
    digest = F.unhex(F.sha2("value", 256)).alias("value")
    per_msg = feed(spark, base_dir).groupBy(*IDENTITY, digest).agg(F.count(F.lit(1)).alias("copies"))
    return per_msg.groupBy("topic").agg(
        F.sum("copies").alias("row_total"),
        F.count(F.lit(1)).alias("messages"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.count_distinct("value").alias("distinct_values"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )


# DuckDB statement computing message_duplication_report over the feed_messages table.
MESSAGE_DUPLICATION_REPORT_SQL = """
SELECT topic, count(*) AS row_total,
       count(DISTINCT (topic_partition, msg_offset)) AS messages,
       count(*) - count(DISTINCT (topic_partition, msg_offset)) AS repeated_rows,
       count(DISTINCT value) AS distinct_values,
       count(DISTINCT CASE WHEN value IS NULL THEN (topic_partition, msg_offset) END) AS null_values
FROM feed_messages GROUP BY topic
"""


def late_delivery_report(spark: SparkSession, base_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per day of stamp time: occurrence messages, those delivered over an hour late, largest lag."""
    occ = occurrence_messages(spark, base_dir, ("timestamp",)).where(F.col("timestamp").isNotNull())
    lag = seconds_between(F.col("published_at"), F.col("timestamp"))
    return (
        occ.withColumn("lag", lag)
        .groupBy(day_of("timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("lag") > late_after_seconds).alias("late"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def title_quality_report(spark: SparkSession, base_dir: str, long_title: int = 200) -> DataFrame:
    """Per site: article messages with null titles or links, no words, padding, or long titles."""
    art = article_messages(spark, base_dir, ("website_id", "article_title", "article_url")).where(
        F.col("website_id").isNotNull()
    )
    title = F.col("article_title")
    return art.groupBy("website_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(title.isNull()).alias("null_titles"),
        F.count_if(F.col("article_url").isNull()).alias("null_urls"),
        F.count_if(F.size(text.tokenize_title(title)) == 0).alias("no_tokens"),
        F.count_if(title.isNotNull() & (text.strip_ws(title) != title)).alias("padded"),
        F.count_if(F.char_length(title) > long_title).alias("long_titles"),
    )


def word_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word id of the word topic with its smallest text, text variants, messages
    and first and last delivery."""
    words = valid_records(feed(spark, base_dir), WORDS_TOPIC)
    return words.groupBy("word_id").agg(
        F.min("word_text").alias("word_text"),
        F.count_distinct("word_text").alias("texts"),
        F.count(F.lit(1)).alias("messages"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
    )


def verify_content_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic, the messages whose stated id differs from the id recomputed from content.

    Messages are first counted per distinct record, so each record's id is
    hashed once and a frequent word joins as few rows.
    """
    src = feed(spark, base_dir)
    sites = site_ids(spark, base_dir).select(
        F.col("website_id").alias("_site_id"), F.col("website_url").alias("_site_url")
    )

    def mismatch(stated: str, computed):
        return ~F.col(stated).eqNullSafe(computed)

    def records(topic: str, fields: list[str]) -> DataFrame:
        decoded = decode_messages(src, [topic], fields)
        return decoded.groupBy("topic", *fields).agg(F.count(F.lit(1)).alias("n"))

    websites = (
        records(WEBSITES_TOPIC, ["website_id", "website_url"])
        .where(F.col("website_url").isNotNull())
        .select("topic", "n", mismatch("website_id", keys.website_id("website_url")).alias("bad"))
    )
    articles = (
        records(ARTICLES_TOPIC, ["article_id", "website_id", "article_url"])
        .join(sites, F.col("website_id") == F.col("_site_id"))
        .select("topic", "n", mismatch("article_id", keys.article_id("_site_url", "article_url")).alias("bad"))
    )
    words = (
        records(WORDS_TOPIC, ["word_id", "word_text"])
        .where(F.col("word_text").isNotNull())
        .withColumn("bad", mismatch("word_id", keys.word_id("word_text")))
    )
    texts = (
        words.groupBy("word_id")
        .agg(F.min(F.when(~F.col("bad"), F.col("word_text"))).alias("_text"))
        .where(F.col("_text").isNotNull())
        .withColumnRenamed("word_id", "_wid")
    )
    occurrences = (
        records(OCCURRENCES_TOPIC, ["occurrence_id", "word_id", "website_id", "article_id"])
        .where(F.col("article_id").isNotNull())
        .join(sites, F.col("website_id") == F.col("_site_id"))
        .join(texts, F.col("word_id") == F.col("_wid"))
        .select(
            "topic",
            "n",
            mismatch("occurrence_id", keys.occurrence_id("_text", "_site_url", "article_id")).alias("bad"),
        )
    )
    checked = websites.unionByName(articles).unionByName(words.select("topic", "n", "bad")).unionByName(occurrences)
    counts = checked.groupBy("topic").agg(
        F.sum("n").alias("checked"), F.sum(F.when(F.col("bad"), F.col("n"))).alias("mismatched")
    )
    topics = spark.createDataFrame([(t,) for t in KNOWN_TOPICS], "topic string")
    return topics.join(counts, "topic", "left").select(
        "topic",
        F.coalesce("checked", F.lit(0)).cast("long").alias("checked"),
        F.coalesce("mismatched", F.lit(0)).cast("long").alias("mismatched"),
    )


def crawl_gaps(spark: SparkSession, base_dir: str, min_hours: float = 2.0) -> DataFrame:
    """Pauses over ``min_hours`` between consecutive crawls (website messages) of a site."""
    return long_pauses(crawl_pauses(crawl_starts(website_messages(spark, base_dir))), min_hours)


def headline_lifetimes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long and in how many crawls each headline was listed, and how many word
    counts its repeats added.

    An edited headline is a new one.  Messages sent before their site's first
    crawl belong to none and are left out.
    """
    articles = article_messages(spark, base_dir, ("website_id", "article_id", "article_title"))
    shown = with_crawl(
        articles.dropna(subset=["website_id", "article_id", "article_title"]),
        crawl_starts(website_messages(spark, base_dir)),
    )
    per_crawl = shown.groupBy("website_id", "article_id", "article_title", "crawl").agg(
        F.count(F.lit(1)).alias("n")
    )
    listed = per_crawl.groupBy("website_id", "article_id", "article_title").agg(
        F.min("crawl").alias("first_crawl"),
        F.max("crawl").alias("last_crawl"),
        F.count(F.lit(1)).alias("crawls"),
        F.sum("n").alias("messages"),
    )
    return listed.select(
        "website_id",
        "article_id",
        "article_title",
        "first_crawl",
        "last_crawl",
        (seconds_between(F.col("last_crawl"), F.col("first_crawl")) / 3600.0).alias("hours_listed"),
        "crawls",
        "messages",
        ((F.col("messages") - 1) * F.size(text.tokenize_title("article_title"))).alias("extra_counts"),
    )


def site_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site and day of delivery: crawls, article messages, distinct and unseen articles."""
    day = day_of("published_at").alias("day")
    crawls = (
        website_messages(spark, base_dir)
        .where(F.col("website_id").isNotNull())
        .groupBy("website_id", day)
        .agg(F.count(F.lit(1)).alias("crawls"))
    )
    stored = table(spark, base_dir, "stored_articles").select("article_id", F.lit(True).alias("_stored"))
    per_article = (
        article_messages(spark, base_dir, ("website_id", "article_id"))
        .where(F.col("website_id").isNotNull())
        .groupBy("website_id", day, "article_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(stored, "article_id", "left")
    )
    articles = per_article.groupBy("website_id", "day").agg(
        F.sum("_n").alias("article_messages"),
        F.count("article_id").alias("distinct_articles"),
        F.count_if(F.col("article_id").isNotNull() & F.col("_stored").isNull()).alias("unseen_articles"),
    )
    both = crawls.join(articles, ["website_id", "day"], "full")
    return both.select(
        "website_id",
        "day",
        *[
            F.coalesce(c, F.lit(0)).cast("long").alias(c)
            for c in ("crawls", "article_messages", "distinct_articles", "unseen_articles")
        ],
    )


def edited_headlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles seen with two or more distinct titles across messages and the store.

    Titles are first summed up one by one, then per article, so each message is
    decoded and moved once.
    """
    # Ties on the time go to the smallest partition and offset for the first
    # and the last title, hence the negated tie-breakers.
    last = F.struct(
        "published_at", (-F.col("topic_partition")).alias("p"), (-F.col("msg_offset")).alias("o")
    )
    sent = article_messages(spark, base_dir, ("article_id", "article_title")).select(
        "article_id", "article_title", F.struct(*PUBLISH_ORDER).alias("first"), last.alias("last")
    )
    stored = table(spark, base_dir, "stored_articles").select(
        "article_id", "article_title", F.lit(True).alias("stored")
    )
    titles = (
        sent.unionByName(stored, allowMissingColumns=True)
        .dropna(subset=["article_id", "article_title"])
        .groupBy("article_id", "article_title")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("stored").alias("stored"))
    )
    return (
        titles.groupBy("article_id")
        .agg(
            F.max(F.when(F.col("stored"), F.col("article_title"))).alias("stored_title"),
            F.count(F.lit(1)).alias("distinct_titles"),
            F.min_by("article_title", "first").alias("first_title"),
            F.max_by("article_title", "last").alias("last_title"),
        )
        .where((F.col("distinct_titles") >= 2) & F.col("first_title").isNotNull())
    )


def article_rescrape_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per article of the feed: sightings, first and last sighting, hours listed, and
    whether the store already had it."""
    msgs = article_messages(spark, base_dir, ("article_id",)).where(F.col("article_id").isNotNull())
    stats = msgs.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.min("published_at").alias("first_seen"),
        F.max("published_at").alias("last_seen"),
    )
    stored = table(spark, base_dir, "stored_articles").select("article_id", F.lit(True).alias("_s"))
    return stats.join(stored, "article_id", "left").select(
        "article_id",
        "sightings",
        "first_seen",
        "last_seen",
        (seconds_between(F.col("last_seen"), F.col("first_seen")) / 3600.0).alias("hours_listed"),
        F.col("_s").isNotNull().alias("stored"),
    )


def feed_orphan_occurrences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles that valid occurrence messages name but neither the feed nor the store describes.

    Occurrences are aggregated per article before the anti-joins, so the joins
    see one row per article rather than one per word.
    """
    src = feed(spark, base_dir)
    per_article = (
        valid_records(src, OCCURRENCES_TOPIC)
        .groupBy("article_id")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min("website_id").alias("website_id"))
    )
    described = valid_records(src, ARTICLES_TOPIC, distinct=False).select("article_id")
    stored = table(spark, base_dir, "stored_articles").select("article_id")
    return (
        per_article.join(stored, "article_id", "left_anti")
        .join(described, "article_id", "left_anti")
        .select("article_id", "website_id", "occurrences")
    )


def preview_words(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` smallest word texts (binary UTF-8 order) of the loaded words table.

    The words table is built as the word load builds it (one row per word id,
    earliest valid message); ``orderBy(...).limit(n)`` runs as a per-partition
    top-n followed by a merge of at most ``n`` rows per partition.
    """
    from tidings.streaming.loads import batch_keyed_rows

    words = batch_keyed_rows(feed(spark, base_dir), WORDS_TOPIC)
    return words.select("word_text").orderBy(F.col("word_text").asc()).limit(n)
