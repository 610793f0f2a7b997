"""Order a site's crawls and place records in them.

A site's history grows with time, so no task gets a whole one: rows are ordered
within a site and day, and only each day's last crawl is carried to later days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.time import day_of, seconds_between


def crawl_starts(websites: DataFrame) -> DataFrame:
    """``website_id, published_at`` of every crawl: each time a site's record was sent."""
    return websites.select("website_id", "published_at").dropna().distinct()


def _carried(marks: DataFrame) -> DataFrame:
    """``website_id, day, carried``: for each day of ``marks`` the site's last crawl before it."""
    earlier = (
        Window.partitionBy("website_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        marks.groupBy("website_id", "day")
        .agg(F.max("crawl").alias("last"))
        .select("website_id", "day", F.max("last").over(earlier).alias("carried"))
    )


def with_crawl(records: DataFrame, crawls: DataFrame) -> DataFrame:
    """``records`` with ``crawl``: the start of their site's latest crawl at or
    before their ``published_at``.  Records without one are left out."""
    starts = crawls.select("website_id", "published_at", F.col("published_at").alias("crawl"))
    marks = records.unionByName(starts, allowMissingColumns=True).withColumn(
        "day", day_of("published_at")
    )
    so_far = Window.partitionBy("website_id", "day").orderBy("published_at")
    placed = marks.withColumn("latest", F.max("crawl").over(so_far)).where("crawl is null")
    return (
        placed.join(_carried(marks), ["website_id", "day"])
        .withColumn("crawl", F.coalesce("latest", "carried"))
        .where("crawl is not null")
        .select(*records.columns, "crawl")
    )


def crawl_pauses(crawls: DataFrame) -> DataFrame:
    """``website_id, gap_start, gap_end`` for each two consecutive crawls of a site."""
    marks = crawls.select(
        "website_id", F.col("published_at").alias("crawl"), day_of("published_at").alias("day")
    )
    before = F.lag("crawl").over(Window.partitionBy("website_id", "day").orderBy("crawl"))
    return (
        marks.withColumn("before", before)
        .join(_carried(marks), ["website_id", "day"])
        .select(
            "website_id",
            F.coalesce("before", "carried").alias("gap_start"),
            F.col("crawl").alias("gap_end"),
        )
        .where("gap_start is not null")
    )


def long_pauses(pauses: DataFrame, min_hours: float) -> DataFrame:
    """The pauses over ``min_hours``, with their length ``gap_hours``."""
    hours = seconds_between(F.col("gap_end"), F.col("gap_start")) / 3600.0
    return pauses.withColumn("gap_hours", hours).where(F.col("gap_hours") > min_hours)
