"""Reading an appended changelog of running totals.

A streaming count in update mode appends, per micro-batch, the new running
total of every group the batch touched.  A group therefore holds one row per
batch that changed it, and its totals only grow: the current value is the
largest total, and summing the rows overcounts.  Retried batches may leave
exact repeats, which the largest total ignores too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.time import day_of


def current_totals(changelog: DataFrame, name: str = "current_total") -> DataFrame:
    """One row per ``(window_start, word_id)`` with its largest end and total."""
    return changelog.groupBy("window_start", "word_id").agg(
        F.max("window_end").alias("window_end"),
        F.max("total_occurrences").alias(name),
    ).select("window_start", "window_end", "word_id", name)


def audit(changelog: DataFrame) -> DataFrame:
    """Per group: rows, exact repeats, current and summed totals, and the overcount.

    Exact repeats are counted in two steps (per distinct row, then per group) so
    that no group's rows are gathered in one place.
    """
    per_row = changelog.groupBy("window_start", "window_end", "word_id", "total_occurrences").agg(
        F.count(F.lit(1)).alias("copies")
    )
    return (
        per_row.groupBy("window_start", "word_id")
        .agg(
            F.sum("copies").alias("changelog_rows"),
            (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
            F.max("total_occurrences").alias("current_total"),
            F.sum(F.col("total_occurrences") * F.col("copies")).alias("summed_total"),
        )
        .withColumn("overcount", F.col("summed_total") - F.col("current_total"))
    )


def daily_totals(changelog: DataFrame) -> DataFrame:
    """Current totals summed per UTC day of ``window_start`` and word."""
    return (
        current_totals(changelog)
        .groupBy(day_of("window_start").alias("day"), "word_id")
        .agg(F.sum("current_total").alias("daily_total"))
    )
