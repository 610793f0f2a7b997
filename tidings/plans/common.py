"""Inputs shared by the jobs: decoded topic records and word texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.schemas import (
    ARTICLES_TOPIC,
    OCCURRENCES_TOPIC,
    WEBSITES_TOPIC,
    WORDS_TOPIC,
)
from tidings.session import configure
from tidings.sources.messages import decode_messages, valid_records
from tidings.sources.tables import read_table


def feed(spark: SparkSession, base_dir: str, partitions: int | None = None) -> DataFrame:
    """The raw message feed as its scan splits it, or dealt over ``partitions``.

    A feed stored in few row groups scans as few tasks; a number of partitions
    then spreads the decoding, at the price of a shuffle of all messages.
    """
    configure(spark)
    messages = read_table(spark, base_dir, "feed_messages")
    return messages.repartition(partitions) if partitions else messages


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, name)


def occurrence_messages(
    spark: SparkSession,
    base_dir: str,
    fields: Sequence[str] = ("word_id", "timestamp", "website_id", "article_id"),
) -> DataFrame:
    """Decoded occurrence messages, one row per message (exact copies collapsed)."""
    return decode_messages(feed(spark, base_dir), [OCCURRENCES_TOPIC], list(fields))


def article_messages(
    spark: SparkSession,
    base_dir: str,
    fields: Sequence[str] = ("article_id", "website_id", "article_title", "article_url"),
) -> DataFrame:
    return decode_messages(feed(spark, base_dir), [ARTICLES_TOPIC], list(fields))


def website_messages(
    spark: SparkSession, base_dir: str, fields: Sequence[str] = ("website_id",)
) -> DataFrame:
    return decode_messages(feed(spark, base_dir), [WEBSITES_TOPIC], list(fields))


def word_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``word_id, word_text``: the smallest text (binary UTF-8 order) of each
    word among valid word messages."""
    return (
        valid_records(feed(spark, base_dir), WORDS_TOPIC, distinct=False)
        .groupBy("word_id")
        .agg(F.min("word_text").alias("word_text"))
    )


def site_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """``website_id, website_name, website_url`` of the crawl profiles."""
    from tidings.functions.keys import website_id

    return table(spark, base_dir, "news_sites").select(
        website_id("website_url").alias("website_id"), "website_name", "website_url"
    )
