"""Pauses between a site's crawls, kept up to date while the crawls stream in.

Each batch appends, for every crawl it touches, the crawl that now follows it.
A later message can only bring that follower closer, so the earliest one on
record is the current one, and a gap that it closes is withdrawn by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings.operators.crawls import crawl_pauses, long_pauses
from tidings.schemas import WEBSITES_TOPIC
from tidings.sources.messages import parse_messages
from tidings.sources.tables import read_or_empty
from tidings.streaming.source import load_id

_OWNER = "load string, batch_id long"
CRAWLS_SCHEMA = f"website_id string, published_at timestamp, {_OWNER}"
PAUSES_SCHEMA = f"website_id string, gap_start timestamp, gap_end timestamp, {_OWNER}"


def crawl_stream(messages: DataFrame, watermark: str) -> DataFrame:
    """Each crawl of a message stream once; state older than the watermark is dropped."""
    websites = parse_messages(messages.where(F.col("topic") == WEBSITES_TOPIC), ["website_id"])
    starts = websites.select("website_id", "published_at").dropna()
    return starts.withWatermark("published_at", watermark).dropDuplicates(["website_id", "published_at"])


def pauses_batch(batch: DataFrame, batch_id: int, root: str, load: str) -> None:
    """Store a batch of crawls, then the pauses that begin or end with one of them."""
    spark = batch.sparkSession
    own = f"load={load}/batch_id={batch_id}"
    batch.write.mode("overwrite").parquet(f"{root}/crawls/{own}")
    new = spark.read.schema(batch.schema).parquet(f"{root}/crawls/{own}")
    first = new.agg(F.min("published_at")).first()[0]
    if first is None:
        return
    known = read_or_empty(spark, f"{root}/crawls", CRAWLS_SCHEMA)
    known = known.where(~((F.col("load") == load) & (F.col("batch_id") > batch_id)))
    # Of the history before this batch's first crawl, only each site's last one matters.
    before = known.where(F.col("published_at") < first).groupBy("website_id")
    near = (
        known.where(F.col("published_at") >= first)
        .select("website_id", "published_at")
        .unionByName(before.agg(F.max("published_at").alias("published_at")))
        .distinct()
    )
    pauses = crawl_pauses(near)
    changed = [
        pauses.join(new.withColumnRenamed("published_at", edge), ["website_id", edge], "left_semi")
        for edge in ("gap_start", "gap_end")
    ]
    changed[0].unionByName(changed[1]).distinct().write.mode("overwrite").parquet(f"{root}/pauses/{own}")


def start_crawl_gap_stream(
    messages: DataFrame, root: str, checkpoint: str, watermark: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the crawls and their pauses under ``root``; read them with ``current_gaps``.

    Messages more than ``watermark`` older than the newest one of earlier
    batches may be ignored.
    """
    load = load_id(checkpoint)
    return (
        crawl_stream(messages, watermark)
        .writeStream.foreachBatch(lambda df, bid: pauses_batch(df, bid, root, load))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_gaps(spark: SparkSession, root: str, min_hours: float = 2.0) -> DataFrame:
    """The gaps over ``min_hours`` as of the last batch."""
    pauses = read_or_empty(spark, f"{root}/pauses", PAUSES_SCHEMA)
    followers = pauses.groupBy("website_id", "gap_start").agg(F.min("gap_end").alias("gap_end"))
    return long_pauses(followers, min_hours)
