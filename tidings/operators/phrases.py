"""Phrases that several titles share, found level by level.

A phrase can only be frequent if every shorter phrase inside it is.  Each level
doubles the length: from the frequent phrases of ``n`` words it builds those of up to
``2 * n``, which begin and end with one of them.  Long titles so cost no more than the
phrases that they share, and a phrase of any length is found in a few levels.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TITLE = ["day", "article_id", "website_id", "tokens"]


def _longer_phrases(titles: DataFrame, length: int) -> DataFrame:
    """Every place of a phrase of ``length + 1`` to ``2 * length`` words that begins and
    ends with a frequent one of ``length`` words; their places are in ``starts``."""
    reach = F.sequence(F.lit(1), F.lit(length))
    places = titles.select(*_TITLE, "starts", F.explode("starts").alias("start"))
    places = places.select(*_TITLE, "start", "starts", F.explode(reach).alias("more"))
    places = places.where(F.array_contains("starts", F.col("start") + F.col("more")))
    words = F.col("more") + length
    phrase = F.array_join(F.slice("tokens", F.col("start") + 1, words), " ")
    return places.select(*_TITLE, "start", words.alias("words"), phrase.alias("phrase"))


def frequent_phrases(titles: DataFrame, least: int, path: str) -> DataFrame:
    """``day, phrase, words, articles, sites``: phrases of two or more words that at
    least ``least`` articles have on a day.

    ``titles`` has one row per ``day``, ``article_id``, ``website_id`` and ``tokens``.
    An article counts once however often it has the phrase, and null sites don't count.
    Each level is written under ``path``.
    """
    spark = titles.sparkSession
    places = F.sequence(F.lit(0), F.size("tokens") - 1)
    titles = titles.where(F.size("tokens") > 1).withColumn("starts", places)
    for level in count():
        length = 2**level
        found = _longer_phrases(titles, length)
        articles = F.count_distinct("article_id").alias("articles")
        phrases = found.groupBy("day", "phrase", "words").agg(
            articles, F.count_distinct("website_id").alias("sites")
        )
        phrases.where(F.col("articles") >= least).write.parquet(f"{path}/phrases/level={level}")
        frequent = spark.read.schema(phrases.schema).parquet(f"{path}/phrases/level={level}")
        longest = frequent.where(F.col("words") == 2 * length).select("day", "phrase")
        if longest.isEmpty():
            return spark.read.schema(phrases.schema).parquet(f"{path}/phrases/*")
        again = found.where(F.col("words") == 2 * length).join(longest, ["day", "phrase"], "left_semi")
        again.groupBy(*_TITLE).agg(F.collect_list("start").alias("starts")).write.parquet(
            f"{path}/titles/level={level}"
        )
        titles = spark.read.parquet(f"{path}/titles/level={level}")
