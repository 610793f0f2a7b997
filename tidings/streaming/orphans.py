"""Occurrences whose article record does not arrive in time, while messages stream in.

The occurrence topic is joined with the article topic as two streams.  A watermark on
each bounds what the join keeps; an occurrence that it passes unmatched can no longer
be matched.  Next to the join, all occurrences are stored as they arrive, so a report
can also name those that are still waiting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings.schemas import ARTICLES_TOPIC, OCCURRENCES_TOPIC, TOPIC_FIELDS
from tidings.sources.messages import parse_messages
from tidings.sources.tables import read_or_empty

_MESSAGE = ["topic_partition", "msg_offset"]
_SEEN = "topic_partition int, msg_offset long, published_at timestamp, occurrence_id string, article_id string"
_JOINED = "topic_partition int, msg_offset long, in_time boolean"


def _valid(messages: DataFrame, topic: str, watermark: str) -> DataFrame:
    fields = list(TOPIC_FIELDS[topic])
    rows = parse_messages(messages.where(F.col("topic") == topic), fields).dropna(subset=fields)
    return rows.withWatermark("published_at", watermark)


def start_orphan_streams(
    messages: DataFrame,
    root: str,
    checkpoint: str,
    watermark: str,
    within: str = "1 hour",
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Store occurrences, and which of them met an article published at most ``within``
    before or after, under ``root``; read them with ``orphans``.

    Messages more than ``watermark`` older than the newest one of earlier batches may be
    ignored.
    """
    occurrences = _valid(messages, OCCURRENCES_TOPIC, watermark).select(
        *_MESSAGE, "published_at", "occurrence_id", "article_id"
    )
    articles = _valid(messages, ARTICLES_TOPIC, watermark).select(
        F.col("article_id").alias("found_id"), F.col("published_at").alias("found_at")
    )
    near = F.expr(
        f"article_id = found_id and found_at >= published_at - interval {within} "
        f"and found_at <= published_at + interval {within}"
    )
    joined = occurrences.join(articles, near, "left_outer").select(
        *_MESSAGE, F.col("found_id").isNotNull().alias("in_time")
    )

    def start(stream: DataFrame, name: str) -> StreamingQuery:
        def write(batch: DataFrame, batch_id: int) -> None:
            batch.distinct().write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")

        return (
            stream.writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    return [start(occurrences, "seen"), start(joined, "joined")]


def orphans(spark: SparkSession, root: str) -> DataFrame:
    """Every occurrence message so far that has met no article in time."""
    seen = read_or_empty(spark, f"{root}/seen", _SEEN).drop("batch_id").distinct()
    met = read_or_empty(spark, f"{root}/joined", _JOINED).where("in_time").select(*_MESSAGE)
    return seen.join(met, _MESSAGE, "left_anti")
