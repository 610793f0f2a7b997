import datetime as dt

from pyspark.sql import functions as F

from tidings.sources.messages import classify_messages, decode_messages, encode_records

FEED = "topic string, topic_partition int, msg_offset long, published_at timestamp, value binary"
T0 = dt.datetime(2026, 11, 2, 8, 0)


def feed(spark, rows):
    data = [
        (t, 0, i, T0, None if v is None else v.encode("utf-8"))
        for i, (t, v) in enumerate(rows)
    ]
    return spark.createDataFrame(data, FEED)


def test_decode_rules(spark):
    occ = "news-occurrences"
    rows = [
        (occ, '{"occurrence_id":"o","word_id":"w","timestamp":"2024-01-01T10:09:59.999999"}'),
        (occ, '{"occurrence_id":"o","timestamp":"2024-01-01T10:10:00"}'),
        (occ, '{"occurrence_id":"o","timestamp":"2024-01-01T10:10:00+01:00"}'),
        (occ, '{"occurrence_id":"o","timestamp":"x"}'),
        ("news-words", '{"word_id":7,"word_text":7,"z":1,"website_id":"s"}'),
        (occ, "{bad"),
        (occ, None),
        ("news-other", '{"word_id":"w"}'),
    ]
    out = decode_messages(feed(spark, rows)).orderBy("msg_offset").collect()
    assert [r.msg_offset for r in out] == list(range(7))
    assert out[0].timestamp == dt.datetime(2024, 1, 1, 10, 9, 59, 999999)
    assert out[0].word_id == "w"
    assert out[1].timestamp == dt.datetime(2024, 1, 1, 10, 10)
    assert out[1].word_id is None
    assert out[2].timestamp == dt.datetime(2024, 1, 1, 9, 10)
    assert out[3].timestamp is None and out[3].occurrence_id == "o"
    assert out[4].word_id == "7" and out[4].word_text == "7"
    assert out[4].website_id is None  # not a field of the word topic
    assert out[5].occurrence_id is None and out[6].occurrence_id is None


def test_exact_copies_are_one_message(spark):
    row = ("news-words", '{"word_id":"w","word_text":"a"}')
    df = feed(spark, [row])
    doubled = df.unionByName(df)
    assert decode_messages(doubled).count() == 1


def test_classify_reasons(spark):
    rows = [
        ("news-other", '{"a":1}'),
        ("news-words", None),
        ("news-words", "{bad"),
        ("news-words", "[1,2]"),
        ("news-words", '{"word_id":"w"}'),
        ("news-occurrences", '{"occurrence_id":"o","word_id":"w","website_id":"s","article_id":"a","timestamp":"nope"}'),
        ("news-words", '{"word_id":"w","word_text":"a"}'),
        ("news-words", "null"),
        ("news-words", "7"),
    ]
    out = classify_messages(feed(spark, rows)).orderBy("msg_offset").collect()
    assert [r.reason for r in out] == [
        "unknown_topic",
        "null_value",
        "unreadable",
        "unreadable",
        "missing_fields",
        "missing_fields",
        None,
        "unreadable",
        "unreadable",
    ]
    assert out[4].null_fields == ["word_text"]
    assert out[5].null_fields == ["timestamp"]
    assert out[0].null_fields == [] and out[6].null_fields == []


def test_encode_round_trip_keeps_micros_nulls_and_accents(spark):
    rows = [
        ("o1", "w", "s", "a", dt.datetime(2026, 11, 2, 7, 12, 57, 548083)),
        ("o2", None, "s", "a", dt.datetime(2026, 11, 2, 7, 12, 57)),
        ("o3", "väljer", "s", "a", None),
    ]
    occ = spark.createDataFrame(
        rows, "occurrence_id string, word_id string, website_id string, article_id string, timestamp timestamp"
    )
    msgs = encode_records(occ, "news-occurrences")
    values = [r.value for r in msgs.collect()]
    assert any('"word_id":null' in v for v in values)
    assert any("väljer" in v for v in values)
    assert any("2026-11-02T07:12:57.548083" in v for v in values)
    as_feed = msgs.select(
        "topic",
        F.lit(0).alias("topic_partition"),
        F.monotonically_increasing_id().alias("msg_offset"),
        F.current_timestamp().alias("published_at"),
        F.col("value").cast("binary").alias("value"),
    )
    back = decode_messages(as_feed, fields=["occurrence_id", "word_id", "website_id", "article_id", "timestamp"])
    got = sorted(tuple(r) for r in back.select(*occ.columns).collect())
    assert got == sorted(rows, key=lambda r: r[0])


def test_article_titles_round_trip_untrimmed(spark):
    arts = spark.createDataFrame(
        [("a", "s", "  Räntan stiger \n", "/x")],
        "article_id string, website_id string, article_title string, article_url string",
    )
    msgs = encode_records(arts, "news-articles")
    as_feed = msgs.select(
        "topic",
        F.lit(0).alias("topic_partition"),
        F.lit(0).cast("long").alias("msg_offset"),
        F.current_timestamp().alias("published_at"),
        F.col("value").cast("binary").alias("value"),
    )
    back = decode_messages(as_feed, fields=["article_title"]).first()
    assert back.article_title == "  Räntan stiger \n"


def test_text_after_an_object_and_times_without_a_date(spark):
    rows = [
        ("news-words", '{"word_id":"a","word_text":"b"} trailing'),
        ("news-words", '{"word_id":"a","word_text":"b"} \n'),
        ("news-occurrences", '{"occurrence_id":"o","timestamp":"12:30"}'),
    ]
    frame = feed(spark, rows)
    assert [r.reason for r in classify_messages(frame).orderBy("msg_offset", "topic").collect()] == [
        "unreadable",
        None,
        "missing_fields",
    ]
    out = decode_messages(frame).orderBy("msg_offset").collect()
    assert out[0].word_id is None and out[1].word_id == "a" and out[2].timestamp is None
