"""Publish records to their topics, into a folder or on a broker."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.sources.messages import encode_records, route_topic


# How messages are sent to a broker unless the caller says otherwise.
BROKER_OPTIONS = {"kafka.compression.type": "gzip", "kafka.retries": "3"}


def record_messages(records: Mapping[str, DataFrame]) -> DataFrame:
    """``(topic, value)`` messages of all records; a record's type, its key in
    ``records``, decides its topic."""
    messages = [encode_records(rows, route_topic(F.lit(kind))) for kind, rows in records.items()]
    return reduce(DataFrame.unionByName, messages)


def publish(messages: DataFrame, format: str = "parquet", **options: str) -> None:
    """Write ``(topic, value)`` messages with Spark's writer for ``format`` and its ``options``.

    ``kafka`` sends them to a broker (needs the Kafka connector), compressed and with
    three retries unless ``options`` say otherwise.  A file format
    fills the new folder ``path``, one subfolder per topic, in the layout that
    ``file_topic_stream`` reads; the writing task stands for the partition.  The
    job fails when any message cannot be written.
    """
    if format == "kafka":
        messages.select("topic", "value").write.format(format).options(**BROKER_OPTIONS | options).save()
        return
    offset = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    messages.select(
        "topic",
        F.spark_partition_id().alias("topic_partition"),
        offset.alias("msg_offset"),
        F.current_timestamp().alias("published_at"),
        F.col("value").cast("binary").alias("value"),
    ).write.format(format).options(**options).partitionBy("topic").save()
