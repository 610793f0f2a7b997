"""Topic messages: decode JSON values into typed records, classify, encode.

A message is identified by ``(topic, topic_partition, msg_offset)``; rows
equal in those columns are copies of one message.  The value is a UTF-8 JSON
object whose fields depend on the topic (``tidings.schemas.TOPIC_FIELDS``).

Decoding rules:

* a null or unreadable value (not a JSON object) gives all fields null;
* a missing field, or a timestamp text that cannot be read, nulls that field only;
* a JSON number in a text field becomes its decimal text; extra fields are ignored;
* timestamp text without offset is UTC, with an offset it is converted to UTC,
  and microseconds are kept;
* fields that do not belong to the message's topic are null;
* text is kept exactly: no trimming, case change or normalization.

Everything runs as JVM expressions (``from_json`` and ``try_cast``), so the
decode fuses with the scan and the filters around it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.schemas import (
    IDENTITY,
    KNOWN_TOPICS,
    RECORD_FIELDS,
    TIMESTAMP_FIELDS,
    TOPIC_FIELDS,
)

_CORRUPT = "_corrupt_record"
# Parse every field as text first; timestamps are cast afterwards so that an
# unreadable timestamp nulls only that field.
_JSON_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in RECORD_FIELDS]
    + [T.StructField(_CORRUPT, T.StringType())]
)
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT}

# Timestamp text layout of encoded records: UTC, six fraction digits, no offset.
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _topics_with(field: str) -> list[str]:
    return [t for t, fields in TOPIC_FIELDS.items() if field in fields]


def parse_messages(messages: DataFrame, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """Add decoded record ``fields`` and an ``unreadable`` flag to raw messages.

    Keeps all input columns except ``value``.  Does not filter or deduplicate.
    """
    keep = [c for c in messages.columns if c != "value"]
    # Parse once per message.  The parsed struct comes out of a one-element
    # ``inline`` so the optimizer cannot copy the parse into filters on decoded
    # fields (pushed below a projection, each such filter would parse again,
    # and before any repartition that spreads the work).
    parsed_struct = F.from_json(F.col("value").cast("string"), _JSON_SCHEMA, _JSON_OPTIONS)
    parsed_rows = messages.select(
        *keep,
        F.col("value").isNull().alias("null_value"),
        (~F.col("value").cast("string").rlike(r"\}\s*\z")).alias("trailing"),
        F.inline(F.array(F.struct(parsed_struct.alias("_json")))),
    )
    parsed = F.col("_json")
    out = [F.col(c) for c in keep]
    for field in fields:
        raw = parsed[field]
        if field in TIMESTAMP_FIELDS:
            # A time without a date would become a time of today.
            raw = F.when(~raw.rlike(r"^\s*T?\d{1,2}:"), raw).try_cast("timestamp")
        own = F.col("topic").isin(*_topics_with(field)) & ~F.col("trailing")
        out.append(F.when(own, raw).alias(field))
    # A value that is not a JSON object parses to a null struct (for example
    # the literal null) or fills the corrupt-record field.  The parser ignores
    # text after an object.
    not_object = parsed.isNull() | parsed[_CORRUPT].isNotNull() | F.col("trailing")
    out.append((~F.col("null_value") & not_object).alias("unreadable"))
    out.append(F.col("null_value"))
    return parsed_rows.select(*out)


def decode_messages(
    feed: DataFrame,
    topics: Iterable[str] = KNOWN_TOPICS,
    fields: Sequence[str] | None = None,
    distinct: bool = True,
) -> DataFrame:
    """Typed records of the given topics: identity, ``published_at`` and ``fields``.

    The topic filter reaches the Parquet scan.  With ``distinct`` exact copies
    of a message collapse to one row.  Copies agree in every column, so the
    collapse is a ``distinct`` over the projected columns: a hash aggregate
    on fixed keys, combined map-side, that moves only the requested fields.
    """
    topics = list(topics)
    fields = list(RECORD_FIELDS if fields is None else fields)
    rows = feed.where(F.col("topic").isin(*topics))
    decoded = parse_messages(rows, fields).select(*IDENTITY, "published_at", *fields)
    if distinct:
        decoded = decoded.distinct()
    return decoded


def null_field_list(topic: Column | None = None) -> Column:
    """``array<string>`` of the null fields of the row's topic, in topic field order."""
    topic = F.col("topic") if topic is None else topic
    expr = None
    for name, fields in TOPIC_FIELDS.items():
        listed = F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in fields]))
        expr = (F.when(topic == name, listed)) if expr is None else expr.when(topic == name, listed)
    return expr.otherwise(F.array().cast("array<string>"))


def classify_messages(feed: DataFrame, distinct: bool = True) -> DataFrame:
    """Every message with ``reason`` (null when valid) and ``null_fields``.

    ``reason`` is the first that applies of ``unknown_topic``, ``null_value``,
    ``unreadable`` (value is not a JSON object) and ``missing_fields`` (a field
    of the topic is null after decoding).  ``null_fields`` is empty unless the
    reason is ``missing_fields``.
    """
    parsed = parse_messages(feed)
    nulls = null_field_list()
    reason = (
        F.when(~F.col("topic").isin(*KNOWN_TOPICS), F.lit("unknown_topic"))
        .when(F.col("null_value"), F.lit("null_value"))
        .when(F.col("unreadable"), F.lit("unreadable"))
        .when(F.size(nulls) > 0, F.lit("missing_fields"))
    )
    out = parsed.select(
        *IDENTITY,
        "published_at",
        *RECORD_FIELDS,
        reason.alias("reason"),
    ).withColumn(
        "null_fields",
        F.when(F.col("reason") == "missing_fields", nulls).otherwise(
            F.array().cast("array<string>")
        ),
    )
    if distinct:
        out = out.distinct()
    return out


def valid_records(
    feed: DataFrame, topic: str, extra: Sequence[str] = (), distinct: bool = True
) -> DataFrame:
    """Loadable records of one topic: every field of the topic decoded and non-null.

    A null or unreadable value nulls every field, so the non-null test alone
    separates valid messages from quarantined ones.  ``extra`` names further
    decoded fields to carry along.
    """
    fields = list(TOPIC_FIELDS[topic]) + [f for f in extra if f not in TOPIC_FIELDS[topic]]
    decoded = decode_messages(feed, [topic], fields, distinct=distinct)
    cond = F.lit(True)
    for f in TOPIC_FIELDS[topic]:
        cond = cond & F.col(f).isNotNull()
    return decoded.where(cond)


# Topic of each record type: ``news-`` plus the lower-cased plural name.
_RECORD_TOPICS = {
    "website": "news-websites",
    "article": "news-articles",
    "word": "news-words",
    "occurrence": "news-occurrences",
}


def route_topic(record_type: Column | str) -> Column:
    """Topic of a record type; an unknown type goes to ``news-<type>``."""
    t = F.lower(F.col(record_type) if isinstance(record_type, str) else record_type)
    expr = None
    for singular, topic in _RECORD_TOPICS.items():
        cond = t.isin(singular, singular + "s")
        expr = F.when(cond, F.lit(topic)) if expr is None else expr.when(cond, F.lit(topic))
    return expr.otherwise(F.concat(F.lit("news-"), t))


def encode_records(records: DataFrame, topic: str | Column) -> DataFrame:
    """One ``(topic, value)`` message per row: a JSON object of all its columns.

    Null fields are written as ``null``, non-ASCII text stays unescaped, and
    timestamps are UTC text with six fraction digits and no offset, so decoding
    the value gives the row back exactly.
    """
    value = F.to_json(
        F.struct(*[F.col(c) for c in records.columns]),
        {"timestampFormat": TIMESTAMP_TEXT, "ignoreNullFields": "false"},
    )
    topic_col = F.lit(topic) if isinstance(topic, str) else topic
    return records.select(topic_col.alias("topic"), value.alias("value"))
