"""Column expressions shared by batch and streaming jobs."""

from tidings.functions.keys import (
    article_id,
    content_id,
    occurrence_id,
    website_id,
    word_id,
)
from tidings.functions.text import normalize_title, strip_ws, tokenize_title
from tidings.functions.time import day_of, hour_of, window_bounds

__all__ = [
    "article_id",
    "content_id",
    "occurrence_id",
    "website_id",
    "word_id",
    "normalize_title",
    "strip_ws",
    "tokenize_title",
    "day_of",
    "hour_of",
    "window_bounds",
]
