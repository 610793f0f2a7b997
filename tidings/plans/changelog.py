"""Jobs over the appended trend changelog (running totals per window and word)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import changelog as ops
from tidings.plans.common import table
from tidings.schemas import TRENDS_SCHEMA
from tidings.session import new_run_dir


def current_trend_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current count of each (window, word): the largest total, never the sum."""
    return ops.current_totals(table(spark, base_dir, "trend_changelog"))


# DuckDB statement computing current_trend_counts over the trend_changelog table.
CURRENT_TREND_COUNTS_SQL = """
SELECT window_start, max(window_end) AS window_end, word_id, max(total_occurrences) AS current_total
FROM trend_changelog
GROUP BY window_start, word_id
"""


def changelog_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.audit(table(spark, base_dir, "trend_changelog")).select(
        "window_start", "word_id", "changelog_rows", "repeated_rows", "current_total", "summed_total", "overcount"
    )


# DuckDB statement computing changelog_audit over the trend_changelog table.
CHANGELOG_AUDIT_SQL = """
WITH g AS (
  SELECT window_start, word_id, count(*) AS changelog_rows,
         max(total_occurrences) AS current_total, sum(total_occurrences) AS summed_total
  FROM trend_changelog GROUP BY window_start, word_id
), d AS (
  SELECT window_start, word_id, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM trend_changelog) GROUP BY window_start, word_id
)
SELECT g.window_start, g.word_id, changelog_rows, changelog_rows - distinct_rows AS repeated_rows,
       current_total, summed_total, summed_total - current_total AS overcount
FROM g JOIN d USING (window_start, word_id)
"""


def changelog_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.daily_totals(table(spark, base_dir, "trend_changelog"))


# DuckDB statement computing changelog_daily_totals over the trend_changelog table.
CHANGELOG_DAILY_TOTALS_SQL = """
SELECT CAST(window_start AS DATE) AS day, word_id, sum(current_total) AS daily_total
FROM (SELECT window_start, word_id, max(total_occurrences) AS current_total
      FROM trend_changelog GROUP BY window_start, word_id)
GROUP BY ALL
"""


def compact_changelog(changelog: DataFrame, target: str) -> DataFrame:
    """Write one current row per (window, word) to ``target`` and return it read back.

    The target must be a new location: the source stays readable until the
    write commits, and a failed write leaves the source untouched.
    """
    compacted = ops.current_totals(changelog, name="total_occurrences")
    compacted.write.mode("errorifexists").parquet(target)
    return changelog.sparkSession.read.schema(TRENDS_SCHEMA).parquet(target)


def compact_trend_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the trend changelog as a compact table in a fresh folder of the shared root."""
    target = new_run_dir(spark, "compact-trends")
    return compact_changelog(table(spark, base_dir, "trend_changelog"), target).select(
        "window_start", "window_end", "word_id", F.col("total_occurrences").cast("long")
    )
