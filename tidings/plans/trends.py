"""Word trend jobs over the occurrence topic.

All counts start from occurrence messages as delivered (exact copies of a
message collapse to one), before any deduplication by occurrence id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.time import day_of, hour_of
from tidings.operators import changelog as changelog_ops
from tidings.operators import trends as ops
from tidings.operators.crawls import crawl_starts, with_crawl
from tidings.operators.ranking import top_per_group, with_previous_window, with_trailing_mean
from tidings.plans.common import occurrence_messages, site_ids, table, website_messages, word_texts
from tidings.schemas import OCCURRENCES_TOPIC
from tidings.session import new_run_dir
from tidings.sources.messages import valid_records


def _counted(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.counted(occurrence_messages(spark, base_dir))


def word_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrence messages per word and 10-minute window, across all sites."""
    return ops.window_counts(occurrence_messages(spark, base_dir, ("word_id", "timestamp")))


# DuckDB common table expression: decoded occurrence messages, one row per message.
OCCURRENCE_MESSAGES_CTE = """
msg AS (
  SELECT DISTINCT ON (topic, topic_partition, msg_offset)
         CASE WHEN json_valid(decode(value)) THEN json_extract_string(decode(value), '$.word_id') END AS word_id,
         CASE WHEN json_valid(decode(value)) THEN json_extract_string(decode(value), '$.website_id') END AS website_id,
         CASE WHEN json_valid(decode(value)) THEN json_extract_string(decode(value), '$.article_id') END AS article_id,
         CASE WHEN json_valid(decode(value))
              THEN try_cast(json_extract_string(decode(value), '$.timestamp') AS TIMESTAMPTZ) END AS ts
  FROM feed_messages
  WHERE topic = 'news-occurrences'
), counted AS (SELECT * FROM msg WHERE ts IS NOT NULL AND word_id IS NOT NULL)
"""

# DuckDB statement computing word_trends over the feed_messages table.
WORD_TRENDS_SQL = f"""
WITH {OCCURRENCE_MESSAGES_CTE}
SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, ts) + INTERVAL 10 MINUTE AS window_end,
       word_id,
       count(*) AS total_occurrences
FROM counted
GROUP BY ALL
"""

# DuckDB statement computing hourly_word_trends over the feed_messages table.
HOURLY_WORD_TRENDS_SQL = f"""
WITH {OCCURRENCE_MESSAGES_CTE}
SELECT date_trunc('hour', ts) AS hour_start, word_id, count(*) AS total_occurrences
FROM counted GROUP BY ALL
"""

# DuckDB statement computing daily_word_counts over the feed_messages table.
DAILY_WORD_COUNTS_SQL = f"""
WITH {OCCURRENCE_MESSAGES_CTE}
SELECT CAST(ts AS DATE) AS day, word_id, count(*) AS occurrences,
       count(DISTINCT article_id) AS articles, count(DISTINCT website_id) AS sites
FROM counted GROUP BY ALL
"""

# DuckDB statement computing word_article_mentions over the feed_messages table.
WORD_ARTICLE_MENTIONS_SQL = f"""
WITH {OCCURRENCE_MESSAGES_CTE}
SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, word_id,
       count(DISTINCT article_id) AS articles, count(DISTINCT website_id) AS sites,
       count(*) AS total_occurrences
FROM counted GROUP BY ALL
"""

# DuckDB statement computing cross_site_words_hourly over the feed_messages table.
CROSS_SITE_WORDS_HOURLY_SQL = f"""
WITH {OCCURRENCE_MESSAGES_CTE}
SELECT date_trunc('hour', ts) AS hour_start, word_id,
       count(DISTINCT website_id) AS sites, count(*) AS total_occurrences
FROM counted WHERE website_id IS NOT NULL GROUP BY ALL
HAVING count(DISTINCT website_id) >= 3
"""


def first_seen_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each occurrence counted once, at its first delivery, per word and window."""
    from tidings.plans.common import feed

    valid = valid_records(
        feed(spark, base_dir), OCCURRENCES_TOPIC, extra=(), distinct=False
    )
    firsts = ops.first_sightings(valid)
    return ops.window_counts(firsts, name="first_seen")


def hourly_word_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.hourly_counts(occurrence_messages(spark, base_dir, ("word_id", "timestamp"))).select(
        "hour_start", "word_id", "total_occurrences"
    )


def daily_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.daily_counts(occurrence_messages(spark, base_dir))


def word_article_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.window_mentions(occurrence_messages(spark, base_dir))


def site_word_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window counts split by site, with the site's name from the crawl profiles.

    The profile table is tiny; the planner broadcasts it on its size estimate.
    """
    counts = ops.site_window_counts(occurrence_messages(spark, base_dir, ("word_id", "timestamp", "website_id")))
    names = site_ids(spark, base_dir).select("website_id", "website_name").dropDuplicates(["website_id"])
    return counts.join(names, "website_id", "left").select(
        "window_start", "website_id", "website_name", "word_id", "total_occurrences"
    )


def cross_site_words_hourly(spark: SparkSession, base_dir: str, min_sites: int = 3) -> DataFrame:
    """Words that at least ``min_sites`` sites used within one clock hour."""
    occ = _counted(spark, base_dir).where(F.col("website_id").isNotNull())
    return (
        occ.groupBy(hour_of("timestamp").alias("hour_start"), "word_id")
        .agg(F.count_distinct("website_id").alias("sites"), F.count(F.lit(1)).alias("total_occurrences"))
        .where(F.col("sites") >= min_sites)
    )


def readable_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window counts with the word's text (null when no valid word message names it)."""
    return (
        word_trends(spark, base_dir)
        .join(word_texts(spark, base_dir), "word_id", "left")
        .select("window_start", "window_end", "word_id", "word_text", "total_occurrences")
    )


def top_words_per_window(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    ranked = top_per_group(word_trends(spark, base_dir), ["window_start"], "total_occurrences", k)
    return ranked.select("window_start", F.col("rank").cast("int").alias("rank"), "word_id", "total_occurrences")


def rising_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each window count next to the same word's count one window earlier (0 if absent)."""
    counts = with_previous_window(word_trends(spark, base_dir), "total_occurrences")
    return counts.select(
        "window_start",
        "word_id",
        "total_occurrences",
        F.col("previous_total_occurrences").alias("previous_occurrences"),
        (F.col("total_occurrences") - F.col("previous_total_occurrences")).alias("delta"),
    )


def word_burst_alerts(
    spark: SparkSession, base_dir: str, min_count: int = 5, factor: float = 3.0, windows: int = 6
) -> DataFrame:
    """Windows where a word's count is at least ``min_count`` and ``factor`` times
    its mean over the ``windows`` windows before (absent windows count as 0)."""
    counts = with_trailing_mean(word_trends(spark, base_dir), "total_occurrences", windows=windows)
    return counts.where(
        (F.col("total_occurrences") >= min_count)
        & (F.col("total_occurrences") >= F.lit(factor) * F.col("baseline"))
    ).select("window_start", "word_id", "total_occurrences", "baseline")


def word_series_filled(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Complete 10-minute series, zeros included, for the ``k`` most frequent words.

    The span is the first to the last window of the whole feed.  Only two
    timestamps reach the driver; each chosen word expands its own series.  The
    counts are written once, and span, words and series are taken from them.
    """
    path = new_run_dir(spark, "word-series")
    word_trends(spark, base_dir).write.parquet(path)
    counts = spark.read.parquet(path)
    span = counts.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi")).first()
    if span is None or span["lo"] is None:
        return counts.select("word_id", "window_start", "total_occurrences").limit(0)
    top = (
        counts.groupBy("word_id")
        .agg(F.sum("total_occurrences").alias("_total"))
        .orderBy(F.col("_total").desc(), F.col("word_id").asc())
        .limit(k)
        .select("word_id")
    )
    series = top.select(
        "word_id",
        F.explode(
            F.sequence(F.lit(span["lo"]), F.lit(span["hi"]), F.expr("INTERVAL 10 MINUTES"))
        ).alias("window_start"),
    )
    chosen = counts.join(F.broadcast(top), "word_id", "left_semi")
    return series.join(chosen, ["word_id", "window_start"], "left").select(
        "word_id", "window_start", F.coalesce("total_occurrences", F.lit(0)).cast("long").alias("total_occurrences")
    )


def emerging_words(
    spark: SparkSession,
    base_dir: str,
    prior_days: float = 28.0,
    feed_days: float = 14.0,
    min_total: int = 20,
    factor: float = 2.0,
) -> DataFrame:
    """Words whose daily rate in the feed is at least ``factor`` times their rate in
    the prior trend changelog (``prior_days`` and ``feed_days`` are the spans
    each input covers)."""
    prior = (
        changelog_ops.current_totals(table(spark, base_dir, "trend_changelog"))
        .groupBy("word_id")
        .agg((F.sum("current_total") / F.lit(prior_days)).alias("prior_daily"))
    )
    fresh = (
        _counted(spark, base_dir)
        .groupBy("word_id")
        .agg(F.count(F.lit(1)).alias("feed_total"))
        .where(F.col("feed_total") >= min_total)
    )
    joined = fresh.join(prior, "word_id", "left").select(
        "word_id",
        "feed_total",
        F.coalesce("prior_daily", F.lit(0.0)).alias("prior_daily"),
        (F.col("feed_total") / F.lit(feed_days)).alias("feed_daily"),
    )
    return joined.where(F.col("feed_daily") >= F.lit(factor) * F.col("prior_daily")).withColumn(
        "ratio",
        F.when(F.col("prior_daily") > 0, F.col("feed_daily") / F.col("prior_daily")),
    )


def word_daily_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily series per word from both the prior changelog and the feed, one row per source."""
    prior = changelog_ops.daily_totals(table(spark, base_dir, "trend_changelog")).select(
        "day", "word_id", F.lit("changelog").alias("source"), F.col("daily_total").alias("occurrences")
    )
    fresh = daily_word_counts(spark, base_dir).select(
        "day", "word_id", F.lit("feed").alias("source"), "occurrences"
    )
    return prior.unionByName(fresh)


def site_top_words_daily(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    occ = _counted(spark, base_dir).where(F.col("website_id").isNotNull())
    counts = occ.groupBy("website_id", day_of("timestamp").alias("day"), "word_id").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    ranked = top_per_group(counts, ["website_id", "day"], "occurrences", k)
    return ranked.select("website_id", "day", F.col("rank").cast("int").alias("rank"), "word_id", "occurrences")


def new_words_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words first seen in the feed that the stored occurrence table never had."""
    first = _counted(spark, base_dir).groupBy("word_id").agg(F.min("timestamp").alias("first_seen"))
    stored = table(spark, base_dir, "stored_occurrences").select("word_id").distinct()
    fresh = first.join(stored, "word_id", "left_anti")
    return fresh.join(word_texts(spark, base_dir), "word_id", "left").select(
        day_of("first_seen").alias("day"), "word_id", "first_seen", "word_text"
    )


def crawl_adjusted_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site, day and word: the share of the site's crawls that show the word.

    Unlike plain counts, this doesn't grow when a site is crawled more often.
    Repeats of a word within a crawl add nothing, and crawls without any word
    don't count.
    """
    words = occurrence_messages(spark, base_dir, ("timestamp", "word_id", "website_id")).dropna(
        subset=["timestamp", "word_id", "website_id"]
    )
    shown = (
        with_crawl(words, crawl_starts(website_messages(spark, base_dir)))
        .select("website_id", "crawl", "word_id")
        .distinct()
        .withColumn("day", day_of("crawl"))
    )
    starts = shown.select("website_id", "day", "crawl").distinct()
    crawls = starts.groupBy("website_id", "day").agg(F.count("*").alias("crawls"))
    return (
        shown.groupBy("website_id", "day", "word_id")
        .agg(F.count("*").alias("crawls_with_word"))
        .join(crawls, ["website_id", "day"])
        .select(
            "website_id",
            "day",
            "word_id",
            "crawls_with_word",
            "crawls",
            (F.col("crawls_with_word") / F.col("crawls")).alias("share"),
        )
    )


def approx_distinct_words_hourly(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct words per hour (relative standard error ``rsd``)."""
    return (
        _counted(spark, base_dir)
        .groupBy(hour_of("timestamp").alias("hour_start"))
        .agg(F.approx_count_distinct("word_id", rsd).alias("approx_words"))
    )


def approx_word_count_percentiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per day, approximate 50th, 90th and 99th percentiles of per-word message counts.

    ``percentile_approx`` returns values taken from the data, with rank error at
    most ``1/accuracy`` of the day's number of words.
    """
    per_word = daily_word_counts(spark, base_dir).select("day", "word_id", "occurrences")
    q = F.percentile_approx("occurrences", [0.5, 0.9, 0.99], accuracy)
    return (
        per_word.groupBy("day")
        .agg(F.count(F.lit(1)).alias("words"), q.alias("_q"))
        .select(
            "day",
            "words",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
    )


def heavy_hitter_words(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Words above ``share`` of a day's word messages, with their counts.

    Counts per (day, word) are exact: the aggregate combines map-side, so the
    shuffle carries one partial row per task and word, whatever the skew.  The
    day total is computed alongside and joined back on the (few) days.
    """
    occ = _counted(spark, base_dir).withColumn("day", day_of("timestamp"))
    per_word = occ.groupBy("day", "word_id").agg(F.count(F.lit(1)).alias("approx_occurrences"))
    per_day = per_word.groupBy("day").agg(F.sum("approx_occurrences").alias("_n"))
    return (
        per_word.join(per_day, "day")
        .where(F.col("approx_occurrences") > F.lit(share) * F.col("_n"))
        .select("day", "word_id", "approx_occurrences")
    )


def hourly_sketches(occurrences: DataFrame, accuracy: int = 14) -> DataFrame:
    """``hour_start, sketch``: a summary of the words of each hour, at most 16 kB large.

    Sketches can be merged: the words of any hours together are estimated from theirs
    alone.  With ``accuracy`` 14 the standard error is below 1 %."""
    hour = hour_of("timestamp").alias("hour_start")
    return occurrences.groupBy(hour).agg(F.hll_sketch_agg("word_id", accuracy).alias("sketch"))


def _merged(sketches: DataFrame, steps: int, hours: int) -> DataFrame:
    """For each hour the merged sketches of ``steps`` hours that lie ``hours`` apart and end with it."""
    later = F.explode(F.sequence(F.lit(0), F.lit((steps - 1) * hours), F.lit(hours)))
    moved = sketches.select("hour_start", "sketch", later.alias("h"))
    moved = moved.withColumn("hour_start", F.col("hour_start") + F.make_dt_interval(hours=F.col("h")))
    return moved.groupBy("hour_start").agg(F.hll_union_agg("sketch").alias("sketch"))


def trend_sketches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct words over the 24 hours and the 7 days that end with each hour.

    Messages are read once, for the stored hourly sketches; spans come from these."""
    path = f"{new_run_dir(spark, 'sketches')}/hourly"
    hourly_sketches(occurrence_messages(spark, base_dir, ("word_id", "timestamp")).dropna()).write.parquet(path)
    hours = spark.read.parquet(path)
    days = _merged(hours, 24, 1)
    weeks = _merged(days, 7, 24)
    spans = [
        span.select("hour_start", F.hll_sketch_estimate("sketch").alias(name))
        for span, name in ((days, "words_24h"), (weeks, "words_7d"))
    ]
    return hours.select("hour_start").join(spans[0], "hour_start").join(spans[1], "hour_start")
