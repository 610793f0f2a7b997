"""Content-derived keys.

A key is the first 16 bytes of SHA-256 over a prefixed UTF-8 text, laid out as
a version-4 UUID: the 13th hex digit is forced to ``4`` and the 17th to one
of ``8 9 a b`` (its two high bits set to ``10``).  Equal content always gives
equal keys, so every crawl of a headline produces the same article key.

Key texts:

    website     website:<website_url>
    article     article:<website_url>|<article_url>     (null link -> None)
    word        word:<word, lower-cased and stripped>
    occurrence  occurrence:<word>|<website_url>|<article_id>
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidings.functions.text import strip_ws


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def content_id(text: Column) -> Column:
    """UUID-shaped key of a text column (null text gives a null key)."""
    h = F.sha2(text, 256)
    variant = F.translate(F.substring(h, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.concat(
        F.substring(h, 1, 8),
        F.lit("-"),
        F.substring(h, 9, 4),
        F.lit("-4"),
        F.substring(h, 14, 3),
        F.lit("-"),
        variant,
        F.substring(h, 18, 3),
        F.lit("-"),
        F.substring(h, 21, 12),
    )


def website_id(website_url: Column | str) -> Column:
    return content_id(F.concat(F.lit("website:"), _col(website_url)))


def article_id(website_url: Column | str, article_url: Column | str) -> Column:
    """Key of an article; the title plays no part, and a null link hashes as ``None``."""
    return content_id(
        F.concat(
            F.lit("article:"),
            _col(website_url),
            F.lit("|"),
            F.coalesce(_col(article_url), F.lit("None")),
        )
    )


def word_id(word: Column | str) -> Column:
    return content_id(F.concat(F.lit("word:"), F.lower(strip_ws(_col(word)))))


def occurrence_id(
    word: Column | str, website_url: Column | str, article_key: Column | str
) -> Column:
    """Key of a word in an article; it has no position or time part."""
    return content_id(
        F.concat(
            F.lit("occurrence:"),
            _col(word),
            F.lit("|"),
            _col(website_url),
            F.lit("|"),
            _col(article_key),
        )
    )
