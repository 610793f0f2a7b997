"""Ranking and comparisons across windows of a word's counts.

Window functions here are partitioned by a time bucket or by a word.  A
bucket's partition holds at most one row per word of the vocabulary, and a
word's partition at most one row per window of the covered time span, so no
partition grows with the number of messages.  For top-k filters Spark pushes
a per-partition limit below the shuffle (window group limit).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    k: int,
    tiebreak: str = "word_id",
) -> DataFrame:
    """The ``k`` rows of each group with the largest ``value``, ranked 1..k.

    Ties go to the smaller ``tiebreak`` in binary order, so ranks are
    consecutive and repeatable.
    """
    w = Window.partitionBy(*groups).orderBy(F.col(value).desc(), F.col(tiebreak).asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def _epoch_seconds(c: str) -> Column:
    return F.unix_seconds(F.col(c))


def with_previous_window(df: DataFrame, value: str, step_seconds: int = 600) -> DataFrame:
    """Add ``previous_<value>``: the same word's value in the window ``step`` earlier, else 0."""
    w = Window.partitionBy("word_id").orderBy(_epoch_seconds("window_start")).rangeBetween(
        -step_seconds, -step_seconds
    )
    return df.withColumn(
        f"previous_{value}", F.coalesce(F.sum(value).over(w), F.lit(0)).cast("long")
    )


def with_trailing_mean(
    df: DataFrame, value: str, windows: int = 6, step_seconds: int = 600, name: str = "baseline"
) -> DataFrame:
    """Add the mean of ``value`` over the ``windows`` windows just before each row.

    Windows without a row count as 0, because the frame is a time range, not a
    row count.
    """
    w = Window.partitionBy("word_id").orderBy(_epoch_seconds("window_start")).rangeBetween(
        -windows * step_seconds, -step_seconds
    )
    return df.withColumn(name, F.coalesce(F.sum(value).over(w), F.lit(0)) / F.lit(float(windows)))
