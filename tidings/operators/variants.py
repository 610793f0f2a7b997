"""Pairs of words that differ by one character.

Words are joined on what is left of them after one character is deleted, so no two
words are compared that can't be variants of each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_character_apart(words: DataFrame) -> DataFrame:
    """``a, b``: pairs of words that inserting, deleting or replacing one code point
    turns into each other, the smaller first.  ``words`` has distinct ``word`` values."""
    places = F.sequence(F.lit(1), F.length("word"))
    shorter = words.where("word != ''").select("word", F.explode(places).alias("place"))
    rest = F.concat(F.expr("substring(word, 1, place - 1)"), F.expr("substring(word, place + 1)"))
    shorter = shorter.withColumn("rest", rest)
    # Replaced: both lack the character at the same place.  That place is the only one.
    left, right = (shorter.withColumnRenamed("word", side) for side in "ab")
    replaced = left.join(right, ["rest", "place"]).where("a < b").select("a", "b")
    # Deleted: what is left is the other word; repeated letters leave it several times.
    deleted = shorter.select("word", "rest").distinct().join(words.toDF("rest"), "rest")
    return replaced.unionByName(
        deleted.select(F.least("word", "rest").alias("a"), F.greatest("word", "rest").alias("b"))
    )
