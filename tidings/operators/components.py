"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, work_dir: str) -> DataFrame:
    """``node, component`` for every node of ``edges (a, b)``; the component is
    the smallest node id that can be reached.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest neighbour, then its smaller ones.  Each round
    is two aggregates and two joins, and paths shrink by a constant factor, so
    the number of rounds grows with the logarithm of the longest path.  Every
    round is written under ``work_dir``, which cuts the lineage; no part of the
    graph is gathered on the driver.  Self-loops and null ends are ignored; an
    empty graph has no components.
    """
    spark = edges.sparkSession
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a != b"
    )
    before = None
    for turn in range(64):
        links = _small_star(_large_star(links)) if turn else links.distinct()
        path = f"{work_dir}/links-{turn}"
        links.write.parquet(path)
        links = spark.read.parquet(path)
        state = links.agg(
            F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))
        ).first()
        if state == before or not state[0]:
            break
        before = state
    else:
        raise RuntimeError("the component search did not settle")
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (
        both.where("b > a")
        .join(least, "a")
        .select(F.col("b").alias("a"), F.col("least").alias("b"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    kept = least.select("a", F.col("least").alias("b"))
    return moved.where("a != b").unionByName(kept).distinct()
