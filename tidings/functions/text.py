"""Headline normalization and tokenization as JVM-side Column expressions.

The word rule: strip white space at both ends, lower-case, delete every
character that is not a letter, a number, underscore, hyphen-minus or white
space, then split on runs of white space.  Punctuation is deleted rather than
split on, so ``2,5`` becomes ``25`` and ``it's`` becomes ``its``.

Java's ``\\w`` and ``\\s`` are ASCII-only, so the classes are spelled out with
Unicode categories.  White space is every separator (category Z), the ASCII
controls tab to carriage return, the information separators U+001C to U+001F
and U+0085; this matches Python's ``str.isspace`` set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Contents of a regex character class holding white space as defined above.
WS_CLASS = r"\t-\r\x{1c}-\x{1f}\x{85}\p{Z}"
# Characters that survive normalization besides white space.
WORD_CLASS = r"\p{L}\p{N}_\-"

_STRIP = rf"^[{WS_CLASS}]+|[{WS_CLASS}]+$"
_DELETE = rf"[^{WORD_CLASS}{WS_CLASS}]"
_TOKEN = rf"[{WORD_CLASS}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space (as defined above) at both ends of a string."""
    return F.regexp_replace(_col(c), _STRIP, "")


def normalize_title(c: Column | str) -> Column:
    """Strip, lower-case, then delete all but word characters and white space.

    Inner white space is kept as it was; a trailing space can remain when the
    title ended in punctuation.  Null stays null.
    """
    return F.regexp_replace(F.lower(strip_ws(c)), _DELETE, "")


def tokenize_title(c: Column | str) -> Column:
    """Title to ``array<string>`` of lower-case words, repeats kept.

    A null or empty title, or one with no word character, gives ``[]``.
    """
    normalized = normalize_title(F.coalesce(_col(c), F.lit("")))
    return F.regexp_extract_all(normalized, F.lit(_TOKEN), F.lit(0))
