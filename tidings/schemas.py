"""Record schemas, topics and table names.

The crawler publishes four record types, one topic each.  Every field is
text except the occurrence timestamp.  Field order here is the order used in
reports that list fields (for example the null fields of a rejected message).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Topic names and the record fields each topic carries, in declaration order.
WEBSITES_TOPIC = "news-websites"
ARTICLES_TOPIC = "news-articles"
WORDS_TOPIC = "news-words"
OCCURRENCES_TOPIC = "news-occurrences"

TOPIC_FIELDS: dict[str, tuple[str, ...]] = {
    WEBSITES_TOPIC: ("website_id", "website_name", "website_url"),
    ARTICLES_TOPIC: ("article_id", "website_id", "article_title", "article_url"),
    WORDS_TOPIC: ("word_id", "word_text"),
    OCCURRENCES_TOPIC: ("occurrence_id", "word_id", "website_id", "article_id", "timestamp"),
}
KNOWN_TOPICS: tuple[str, ...] = tuple(TOPIC_FIELDS)

# The key column of each keyed table, and the table each topic loads into.
TOPIC_KEY: dict[str, str] = {
    WEBSITES_TOPIC: "website_id",
    ARTICLES_TOPIC: "article_id",
    WORDS_TOPIC: "word_id",
    OCCURRENCES_TOPIC: "occurrence_id",
}
TOPIC_TABLE: dict[str, str] = {
    WEBSITES_TOPIC: "websites",
    ARTICLES_TOPIC: "articles",
    WORDS_TOPIC: "words",
    OCCURRENCES_TOPIC: "occurrences",
}

# Every decoded record field once, in the order decoded rows carry them.
RECORD_FIELDS: tuple[str, ...] = (
    "website_id",
    "website_name",
    "website_url",
    "article_id",
    "article_title",
    "article_url",
    "word_id",
    "word_text",
    "occurrence_id",
    "timestamp",
)
TIMESTAMP_FIELDS = frozenset({"timestamp"})

IDENTITY = ("topic", "topic_partition", "msg_offset")

FEED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


WEBSITES_SCHEMA = _strings(*TOPIC_FIELDS[WEBSITES_TOPIC])
ARTICLES_SCHEMA = _strings(*TOPIC_FIELDS[ARTICLES_TOPIC])
WORDS_SCHEMA = _strings(*TOPIC_FIELDS[WORDS_TOPIC])
OCCURRENCES_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in TOPIC_FIELDS[OCCURRENCES_TOPIC][:-1]]
    + [T.StructField("timestamp", T.TimestampType())]
)
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "websites": WEBSITES_SCHEMA,
    "articles": ARTICLES_SCHEMA,
    "words": WORDS_SCHEMA,
    "occurrences": OCCURRENCES_SCHEMA,
}

TRENDS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("word_id", T.StringType()),
        T.StructField("total_occurrences", T.LongType()),
    ]
)
