"""Jobs over stored listing pages: crawl health, headline extraction, messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.time import day_of
from tidings.plans.common import table
from tidings.session import new_run_dir
from tidings.sources.publish import record_messages


def crawl_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site and day of fetch: pages, failures, truncated pages, stored copies, bytes.

    Per-row flags are computed next to the scan, so the per-page dedup that
    follows shuffles a few numbers per page instead of the page HTML.
    """
    pages = table(spark, base_dir, "listing_pages")
    html = F.col("html")
    ok = (F.col("status") == 200) & html.isNotNull()
    flags = pages.select(
        "page_id",
        "site",
        day_of("fetched_at").alias("day"),
        (~ok).alias("failed"),
        (ok & ~F.lower(html).contains("</html>")).alias("truncated"),
        F.coalesce(F.octet_length(html), F.lit(0)).cast("long").alias("html_bytes"),
    )
    per_page = flags.groupBy("page_id", "site", "day", "failed", "truncated", "html_bytes").agg(
        F.count(F.lit(1)).alias("copies")
    )
    return per_page.groupBy("site", "day").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if("failed").alias("failed"),
        F.count_if("truncated").alias("truncated"),
        (F.sum("copies") - F.count(F.lit(1))).alias("duplicate_rows"),
        F.sum("html_bytes").alias("html_bytes"),
    )


# DuckDB statement computing crawl_health over listing_pages.
CRAWL_HEALTH_SQL = """
WITH p AS (
  SELECT page_id, any_value(site) AS site, any_value(CAST(fetched_at AS DATE)) AS day,
         any_value(status) AS status, any_value(html) AS html, count(*) AS copies
  FROM listing_pages GROUP BY page_id
)
SELECT site, day, count(*) AS pages,
       count(*) FILTER (WHERE status <> 200 OR html IS NULL) AS failed,
       count(*) FILTER (WHERE status = 200 AND html IS NOT NULL AND NOT contains(lower(html), '</html>')) AS truncated,
       sum(copies) - count(*) AS duplicate_rows,
       sum(coalesce(octet_length(encode(html)), 0)) AS html_bytes
FROM p GROUP BY site, day
"""


def headlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline cards of every successfully fetched listing page, rules applied.

    Columns: ``page_id, card, site, website_name, website_url, fetched_at,
    article_title, fallback_title, prefix, ad_label, promotion_label,
    article_url``.  Stored copies of a page give one set of cards.
    """
    from tidings.operators.extract import extract_cards, select_headlines

    sites = table(spark, base_dir, "news_sites").select("site", "website_name", "website_url", "layout")
    pages = table(spark, base_dir, "listing_pages").where(
        (F.col("status") == 200) & F.col("html").isNotNull()
    )
    with_layout = pages.join(sites.select("site", "layout"), "site")
    cards = extract_cards(with_layout)
    page_info = pages.select("page_id", "site", "fetched_at").distinct()
    cards = cards.join(page_info, "page_id").join(sites, "site")
    picked = select_headlines(cards, table(spark, base_dir, "site_rules"))
    return picked.select(
        "page_id",
        "card",
        "site",
        "website_name",
        "website_url",
        "fetched_at",
        "article_title",
        "fallback_title",
        "prefix",
        "ad_label",
        "promotion_label",
        "article_url",
    )


def extract_headlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per headline card of every stored listing page, by its site's layout."""
    return headlines(spark, base_dir)


def stored_headlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """``headlines``, written first: jobs that read them several times parse each page once."""
    path = new_run_dir(spark, "headlines")
    headlines(spark, base_dir).write.parquet(path)
    return spark.read.parquet(path)


def crawl_records(
    spark: SparkSession, base_dir: str, found: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The crawler's four record types for the stored pages, or for the headlines ``found`` on them.

    Every stored page is one crawl and gives one website record; each kept
    card gives an article record; each title token gives a word record and an
    occurrence record stamped with the page's fetch time (the current time
    when the fetch time is unknown).  Keys come from the profile's base URL,
    never from the fetched host.  Repeated tokens are kept.
    """
    from tidings.functions import keys, text

    sites = table(spark, base_dir, "news_sites").select("site", "website_name", "website_url")
    crawls = (
        table(spark, base_dir, "listing_pages")
        .select("page_id", "site")
        .distinct()
        .join(sites, "site")
        .select(keys.website_id("website_url").alias("website_id"), "website_name", "website_url")
    )
    found = headlines(spark, base_dir) if found is None else found
    cards = found.select(
        keys.article_id("website_url", "article_url").alias("article_id"),
        keys.website_id("website_url").alias("website_id"),
        "article_title",
        "article_url",
        "website_url",
        F.coalesce("fetched_at", F.current_timestamp()).alias("timestamp"),
    )
    tokens = cards.select(
        "article_id", "website_id", "website_url", "timestamp",
        F.explode(text.tokenize_title("article_title")).alias("word"),
    )
    return {
        "websites": crawls,
        "articles": cards.select("article_id", "website_id", "article_title", "article_url"),
        "words": tokens.select(keys.word_id("word").alias("word_id"), F.col("word").alias("word_text")),
        "occurrences": tokens.select(
            keys.occurrence_id("word", "website_url", "article_id").alias("occurrence_id"),
            keys.word_id("word").alias("word_id"),
            "website_id",
            "article_id",
            "timestamp",
        ),
    }


def build_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Article records of every kept headline card of the stored listing pages."""
    return crawl_records(spark, base_dir)["articles"]


def build_occurrences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrence records of the stored listing pages: one per title token, stamped with fetch time."""
    return crawl_records(spark, base_dir)["occurrences"]


def crawl_listing_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entry point of the crawler: stored listing pages to ``(topic, value)`` messages
    on the four topics."""
    return record_messages(crawl_records(spark, base_dir, stored_headlines(spark, base_dir)))


def layout_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites and times at which changed page markup began to hide headlines.

    Counts the card titles per page that each site's layout still finds in a run, before
    any card rules, and looks for a lasting fall."""
    from tidings.operators.drift import falling_yields
    from tidings.operators.extract import card_title, extract_cards

    layouts = table(spark, base_dir, "news_sites").select("site", "layout")
    fetched = table(spark, base_dir, "run_pages").where("status = 200 and html is not null")
    titles = extract_cards(fetched.join(layouts, "site")).where(F.length(card_title()) > 0)
    counts = titles.groupBy("page_id").agg(F.count("*").alias("titles"))
    pages = fetched.select("page_id", "site", "run_id").distinct().join(layouts, "site", "left_semi")
    # A run starts with its first page, fetched well or not.
    starts = table(spark, base_dir, "run_pages").groupBy("site", "run_id").agg(F.min("fetched_at").alias("started_at"))
    runs = pages.join(counts, "page_id", "left").groupBy("site", "run_id").agg(
        (F.sum(F.coalesce("titles", F.lit(0))) / F.count("*")).alias("titles_per_page")
    )
    return falling_yields(runs.join(starts, ["site", "run_id"]))
