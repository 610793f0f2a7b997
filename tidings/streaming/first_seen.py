"""Streaming count of each occurrence at its first delivery.

Batches arrive in any order, so a later batch can bring an earlier delivery of an
occurrence that was counted already.  Then its count moves: the old window and word
lose one, the new ones gain one.

Spark's state store keeps the earliest delivery of each occurrence id, with the batch
that brought it.  That tells new ids, which only add to the counts, from moved ones.
What an id was counted under before is looked up by key, for the few moved ids only.

Each batch appends the new totals of the groups that it changed, lowered ones
included, to a changelog partitioned by day.  Only the touched days are read for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings.functions.time import day_of, window_bounds
from tidings.operators.keyed import rows_with_keys, write_by_key
from tidings.schemas import OCCURRENCES_TOPIC, TOPIC_FIELDS
from tidings.sources.tables import read_or_empty
from tidings.streaming.trends import occurrence_stream

_GROUP = ["window_start", "window_end", "word_id"]
_COUNTED = "occurrence_id string, timestamp timestamp, word_id string, batch_id long, slot int"
_CHANGELOG = (
    "window_start timestamp, window_end timestamp, word_id string, first_seen long, batch_id long, day date"
)


def first_deliveries(messages: DataFrame) -> DataFrame:
    """A stream of the occurrence ids that a batch touches, each with its earliest
    delivery so far.  ``is_new`` says whether the id is new and ``is_changed`` whether
    this batch brought the delivery; both stay the same when a batch is retried."""
    occurrences = occurrence_stream(messages).dropna(subset=list(TOPIC_FIELDS[OCCURRENCES_TOPIC]))
    batch_time = F.current_timestamp()
    delivery = F.struct(
        "published_at", "topic_partition", "msg_offset", "timestamp", "word_id", batch_time.alias("batch_time")
    )
    firsts = (
        occurrences.select("occurrence_id", delivery.alias("delivery"), batch_time.alias("batch_time"))
        .groupBy("occurrence_id")
        .agg(F.min("delivery").alias("first"), F.min("batch_time").alias("known_since"))
    )
    return firsts.select(
        "occurrence_id",
        "first.timestamp",
        "first.word_id",
        (F.col("known_since") == batch_time).alias("is_new"),
        (F.col("first.batch_time") == batch_time).alias("is_changed"),
    )


def _count(rows: DataFrame, change: int) -> DataFrame:
    start, end = window_bounds("timestamp")
    return rows.select(
        start.alias("window_start"), end.alias("window_end"), "word_id", F.lit(change).alias("change")
    )


def totals_batch(touched: DataFrame, batch_id: int, root: str) -> None:
    """Store what a batch counts each id under, and append the totals that this changes.

    A batch that is retried sees what was there before it and replaces its own."""
    spark = touched.sparkSession
    counted = touched.where("is_changed").drop("is_changed").persist()
    changed = None
    try:
        moved = counted.where("not is_new")
        n_moved = moved.count()
        write_by_key(counted.drop("is_new"), "occurrence_id", f"{root}/counted/batch_id={batch_id}")
        changes = _count(counted, 1)
        if n_moved:
            log = read_or_empty(spark, f"{root}/counted", _COUNTED).where(F.col("batch_id") < batch_id)
            last = F.max_by(F.struct("timestamp", "word_id"), "batch_id").alias("last")
            before = rows_with_keys(log, moved, "occurrence_id", n_moved).groupBy("occurrence_id").agg(last)
            changes = changes.unionByName(_count(before.select("last.*"), -1))
        changed = changes.groupBy(*_GROUP).agg(F.sum("change").alias("change")).where("change != 0")
        changed = changed.withColumn("day", day_of("window_start")).persist()
        days = [row.day for row in changed.select("day").distinct().collect()]
        if not days:
            return
        log = read_or_empty(spark, f"{root}/changelog", _CHANGELOG)
        before = newest_totals(log.where(F.col("day").isin(days) & (F.col("batch_id") < batch_id)))
        total = F.col("change") + F.coalesce("first_seen", F.lit(0))
        changed.join(before, _GROUP, "left").select(*_GROUP, total.alias("first_seen"), "day").write.mode(
            "overwrite"
        ).partitionBy("day").parquet(f"{root}/changelog/batch_id={batch_id}")
    finally:
        counted.unpersist()
        if changed is not None:
            changed.unpersist()


def newest_totals(log: DataFrame) -> DataFrame:
    """The last written total of each window and word; totals can fall as well as rise."""
    return log.groupBy(*_GROUP).agg(F.max_by("first_seen", "batch_id").alias("first_seen"))


def start_first_seen_stream(
    messages: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the counts under ``root``, which belongs to this checkpoint alone; read them
    with ``first_seen_counts``."""
    return (
        first_deliveries(messages)
        .writeStream.outputMode("update")
        .foreachBatch(lambda touched, batch_id: totals_batch(touched, batch_id, root))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def first_seen_counts(spark: SparkSession, root: str) -> DataFrame:
    """``window_start, window_end, word_id, first_seen`` as of the last batch."""
    log = read_or_empty(spark, f"{root}/changelog", _CHANGELOG)
    return newest_totals(log).where("first_seen > 0")
