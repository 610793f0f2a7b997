"""Word counts over occurrence records.

The input of every count here is occurrence records with ``timestamp`` and
``word_id`` (and, where a count needs them, ``website_id`` and
``article_id``).  Counts use the occurrence stream as delivered, before any
deduplication by ``occurrence_id``: a word twice in a title counts twice and a
re-crawl counts again.  Rows with a null timestamp or word are not counted.

All counts are plain ``groupBy`` aggregates: partial counts are combined
map-side, so frequent words do not skew the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.time import WINDOW, day_of, hour_of


def counted(occurrences: DataFrame) -> DataFrame:
    """Occurrence rows that trend counts include."""
    return occurrences.where(F.col("timestamp").isNotNull() & F.col("word_id").isNotNull())


def window_counts(occurrences: DataFrame, width: str = WINDOW, name: str = "total_occurrences") -> DataFrame:
    """Rows per word and tumbling window: ``window_start, window_end, word_id, <name>``."""
    w = F.window("timestamp", width)
    return (
        counted(occurrences)
        .groupBy(w.alias("w"), "word_id")
        .agg(F.count(F.lit(1)).alias(name))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "word_id",
            name,
        )
    )


def hourly_counts(occurrences: DataFrame) -> DataFrame:
    return (
        counted(occurrences)
        .groupBy(hour_of("timestamp").alias("hour_start"), "word_id")
        .agg(F.count(F.lit(1)).alias("total_occurrences"))
    )


def _per_article(occurrences: DataFrame, bucket: Column) -> DataFrame:
    """Rows ``n`` per time bucket, word, article and site.  Distinct counts copy
    their input for each counted column, so they start from these fewer rows."""
    return occurrences.groupBy(bucket, "word_id", "article_id", "website_id").agg(
        F.count(F.lit(1)).alias("n")
    )


def daily_counts(occurrences: DataFrame) -> DataFrame:
    """Per UTC day and word: messages, distinct articles and distinct sites."""
    return (
        _per_article(counted(occurrences), day_of("timestamp").alias("day"))
        .groupBy("day", "word_id")
        .agg(
            F.sum("n").alias("occurrences"),
            F.count_distinct("article_id").alias("articles"),
            F.count_distinct("website_id").alias("sites"),
        )
    )


def window_mentions(occurrences: DataFrame, width: str = WINDOW) -> DataFrame:
    """Per window and word: distinct articles, distinct sites and all rows."""
    return (
        _per_article(counted(occurrences), F.window("timestamp", width).alias("w"))
        .groupBy("w", "word_id")
        .agg(
            F.count_distinct("article_id").alias("articles"),
            F.count_distinct("website_id").alias("sites"),
            F.sum("n").alias("total_occurrences"),
        )
        .select(F.col("w.start").alias("window_start"), "word_id", "articles", "sites", "total_occurrences")
    )


def site_window_counts(occurrences: DataFrame, width: str = WINDOW) -> DataFrame:
    w = F.window("timestamp", width)
    return (
        counted(occurrences)
        .where(F.col("website_id").isNotNull())
        .groupBy(w.alias("w"), "website_id", "word_id")
        .agg(F.count(F.lit(1)).alias("total_occurrences"))
        .select(F.col("w.start").alias("window_start"), "website_id", "word_id", "total_occurrences")
    )


def first_sightings(occurrences: DataFrame) -> DataFrame:
    """One row per ``occurrence_id``: its earliest delivery.

    Deliveries are ordered by ``published_at``, then ``topic_partition`` and
    ``msg_offset``.  Counting these instead of all rows keeps re-crawls from
    inflating trends.
    """
    from tidings.operators.dedup import first_per_key

    return first_per_key(
        occurrences,
        ["occurrence_id"],
        ["published_at", "topic_partition", "msg_offset"],
        ["word_id", "website_id", "article_id", "timestamp", "published_at", "topic_partition", "msg_offset"],
    )
