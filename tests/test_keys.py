import re

from pyspark.sql import functions as F

from tidings.functions.keys import article_id, content_id, occurrence_id, website_id, word_id

# Key texts and the keys they must give.
KNOWN = [
    ("7e954fac-80a6-48dc-b70a-020a4824ab5e", "website:https://news.example"),
    ("e7c9cb81-32ad-4c4a-9b22-431d1bbb29e5", "article:https://news.example|/a/1"),
    ("a1f2dd5f-6537-4203-8b8a-990a7a9b6ea1", "article:https://news.example|None"),
    ("44f5ab71-96df-47d8-9c90-27aaf1e97859", "word:väljer"),
    ("e5d265f7-96ed-4888-b3cd-592876f57dbb", "word:ja"),
    ("da973876-0b29-484a-aab0-e87908fc54e3", "occurrence:ja|https://news.example|e7c9cb81-32ad-4c4a-9b22-431d1bbb29e5"),
]
UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def test_content_id_of_key_texts(spark):
    df = spark.createDataFrame([(t,) for _, t in KNOWN], "t string")
    got = [r[0] for r in df.select(content_id(F.col("t"))).collect()]
    assert got == [k for k, _ in KNOWN]


def test_helpers_build_the_key_texts(spark):
    df = spark.createDataFrame([("https://news.example", "/a/1", None, "ja")], "u string, a string, n string, w string")
    r = df.select(
        website_id("u").alias("site"),
        article_id("u", "a").alias("art"),
        article_id("u", "n").alias("art_none"),
        word_id("w").alias("word"),
        occurrence_id("w", "u", article_id("u", "a")).alias("occ"),
    ).first()
    assert r.site == KNOWN[0][0]
    assert r.art == KNOWN[1][0]
    assert r.art_none == KNOWN[2][0]
    assert r.word == KNOWN[4][0]
    assert r.occ == KNOWN[5][0]


def test_keys_match_python_hash(spark):
    import hashlib
    import uuid

    def python_key(text):
        digest = bytearray(hashlib.sha256(text.encode("utf-8")).digest()[:16])
        digest[6] = (digest[6] & 0x0F) | 0x40
        digest[8] = (digest[8] & 0x3F) | 0x80
        return str(uuid.UUID(bytes=bytes(digest)))

    texts = [f"word:{w}" for w in ["a", "ö", "🙂", "x" * 300, "25", "-"]]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(content_id(F.col("t"))).collect()]
    assert got == [python_key(t) for t in texts]
    assert all(UUID4.match(g) for g in got)


def test_build_websites_uses_base_url(spark, data_root):
    from tidings.plans.store import build_websites

    rows = build_websites(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == 8
    for r in rows:
        assert UUID4.match(r.website_id)
    sites = spark.read.parquet(f"{data_root}/sf0.01/news_sites.parquet")
    check = sites.select(website_id("website_url").alias("a"), website_id("fetch_host").alias("b"))
    assert check.where(F.col("a") != F.col("b")).count() >= 1
