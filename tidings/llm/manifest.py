"""Merkle manifest of a dataset: one digest that vouches for every document.

Each document is hashed to a leaf.  The leaves of a language, in order of
``doc_id``, form a binary hash tree, and the languages' roots form the tree of
the whole dataset.  With the hashes beside its way to the root, any document can
be checked against the root alone, without the other documents.

Trees are cut into superblocks of neighbouring nodes.  On the way up every
superblock is reduced to its top node, until a tree has one node left.  On the
way down each superblock meets the hashes that it needs from outside in one
cogroup, which joins them to the hashes inside the block.  No task holds more
than one superblock and its way to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.session import new_run_dir

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_NODES = "tree string, place long, size long, digest string"
_ROUTES = "tree string, block long, route string, subroot string, root string"


def document_digest(fields: dict[str, Column]) -> Column:
    """SHA-256 of a document's fields, each written as its length in bytes, a
    colon and its text, or as ``-`` where it is null."""
    parts = []
    for name in FIELDS:
        text = fields[name].cast("string")
        written = F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        parts.append(F.coalesce(written, F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def manifest(
    documents: DataFrame, received: dict[str, Column] | None = None, steps: int = 10
) -> DataFrame:
    """Every document's place in the manifest, and whether a received copy fits it.

    ``received`` gives the fields in which the received copies may differ, as
    expressions over ``documents``; without it each document is checked as it is.
    A superblock spans ``steps`` levels and so has up to ``2 ** steps`` nodes.

    Returns one row per row of ``documents``: ``doc_id``, ``leaf``, ``subroot``
    (its language's root), ``root``, ``proof_sha256`` (digest of the hashes beside
    its way to the root, from the leaf up), ``folded_root`` (the root that follows
    from the received copy and these hashes) and ``verified``.

    Any field may be null; documents without a language form a tree of their own,
    which comes first.  Repeated rows are leaves of their own.  An empty table has
    no rows.  Other columns are ignored.
    """
    fields = {name: F.col(name) for name in FIELDS}
    changed = fields | (received or {})
    same = F.lit(True)
    for name in FIELDS:
        same = same & changed[name].eqNullSafe(fields[name])
    leaves = documents.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
        "doc_id",
        document_digest(fields).alias("digest"),
        F.when(~same, document_digest(changed)).alias("received"),
    )
    work = new_run_dir(documents.sparkSession, "manifest")
    languages = _grow(_in_order(leaves, ["doc_id", "digest"], f"{work}/leaves"), steps, f"{work}/language")
    subroots = languages[-1].select(
        F.lit("").alias("tree"), F.col("tree").alias("language"), "digest"
    )
    top = _grow(_in_order(subroots, ["language"], f"{work}/subroots"), steps, f"{work}/top")

    routes = top[-1].select(
        "tree",
        F.lit(0).cast("long").alias("block"),
        F.lit("").alias("route"),
        F.lit(None).cast("string").alias("subroot"),
        F.col("digest").alias("root"),
    )
    for nodes in reversed(top[1:-1]):
        routes = _meet(nodes, routes, steps, _routes_of_nodes, _ROUTES)
    routes = _meet(top[0], routes, steps, _routes_of_languages, _ROUTES)
    for nodes in reversed(languages[1:-1]):
        routes = _meet(nodes, routes, steps, _routes_of_nodes, _ROUTES)
    return _meet(
        languages[0],
        routes,
        steps,
        _checked,
        "doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
        "folded_root string, verified boolean",
    )


def _in_order(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``rows`` with their ``place`` among those of their ``tree``, from 0, and the tree's ``size``.

    The rows are range-partitioned and stored once.  Their places follow from the
    row counts of the partitions, so no tree is sorted in one task.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path)
    stored = stored.withColumn("part", F.shiftright("row", 33))
    counts = stored.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    so_far = F.sum("n").over(Window.partitionBy("tree").orderBy("part"))
    shifts = counts.select(
        "tree",
        "part",
        (so_far - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("size"),
    )
    placed = stored.join(shifts, ["tree", "part"])
    return placed.withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _grow(nodes: DataFrame, steps: int, path: str) -> list[DataFrame]:
    """The given nodes and, from the bottom up, the top nodes of their superblocks,
    until each tree has one node."""
    levels = [nodes]
    while True:
        blocks = levels[-1].withColumn("block", F.shiftright("place", steps)).groupBy("tree", "block")
        tops = blocks.applyInPandas(lambda block: _top_node(block, steps), _NODES)
        tops.write.parquet(f"{path}-{len(levels)}")
        levels.append(nodes.sparkSession.read.parquet(f"{path}-{len(levels)}"))
        if (levels[-1].agg(F.max("size")).first()[0] or 1) == 1:
            return levels


def _meet(
    nodes: DataFrame, routes: DataFrame, steps: int, join: Callable[..., pd.DataFrame], schema: str
) -> DataFrame:
    """Each superblock's nodes together with the route from its top node to the root."""
    keys = ["tree", "block"]
    inside = nodes.withColumn("block", F.shiftright("place", steps)).groupBy(*keys)
    met = inside.cogroup(routes.groupBy(*keys))
    return met.applyInPandas(lambda block, route: join(block, route, steps), schema)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(digests: list[str], size: int, steps: int) -> list[list[str]]:
    """A superblock's nodes, level by level, up to its top node; ``size`` is the
    number of nodes in its whole tree, which a small tree's height depends on."""
    levels = [digests]
    for _ in range(min(steps, (size - 1).bit_length())):
        below = levels[-1]
        levels.append([_hash("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return levels


def _top_node(nodes: pd.DataFrame, steps: int) -> pd.DataFrame:
    nodes = nodes.sort_values("place")
    size = int(nodes["size"].iloc[0])
    top = _levels(nodes["digest"].tolist(), size, steps)[-1][0]
    above = (size - 1 >> steps) + 1
    return pd.DataFrame(
        {"tree": nodes["tree"].iloc[:1], "place": nodes["block"].iloc[:1], "size": above, "digest": top}
    )


def _routes(nodes: pd.DataFrame, outside: str, steps: int) -> list[str]:
    """For each node the steps to the root: the hash beside the way, after ``<`` if
    it comes first and ``>`` if it comes second, or ``=`` where there is none."""
    levels = _levels(nodes["digest"].tolist(), int(nodes["size"].iloc[0]), steps)[:-1]
    routes = []
    for place in range(len(nodes)):
        way = []
        for level in levels:
            beside = place ^ 1
            way.append("<>"[beside > place] + level[beside] if beside < len(level) else "=")
            place >>= 1
        routes.append(" ".join([*way, outside] if outside else way))
    return routes


def _routes_of_nodes(nodes: pd.DataFrame, route: pd.DataFrame, steps: int) -> pd.DataFrame:
    """Routes of nodes, each of which is the top node of a superblock one level down."""
    nodes = nodes.sort_values("place")
    return pd.DataFrame(
        {
            "tree": nodes["tree"],
            "block": nodes["place"],
            "route": _routes(nodes, route["route"].iloc[0], steps),
            "subroot": route["subroot"].iloc[0],
            "root": route["root"].iloc[0],
        }
    )


def _routes_of_languages(nodes: pd.DataFrame, route: pd.DataFrame, steps: int) -> pd.DataFrame:
    """The same for the roots of the languages, whose trees go on below them."""
    nodes = nodes.sort_values("place")
    routes = _routes_of_nodes(nodes, route, steps)
    return routes.assign(tree=nodes["language"], block=0, subroot=nodes["digest"])


def _folded(digest: str, way: list[str]) -> str:
    for step in way:
        beside = step[1:]
        digest = _hash(beside + digest if step[0] == "<" else digest + beside)
    return digest


def _checked(leaves: pd.DataFrame, route: pd.DataFrame, steps: int) -> pd.DataFrame:
    leaves = leaves.sort_values("place")
    root = route["root"].iloc[0]
    ways = [r.split() for r in _routes(leaves, route["route"].iloc[0], steps)]
    received = leaves["received"].where(leaves["received"].notna(), leaves["digest"])
    folded = [_folded(digest, way) for digest, way in zip(received, ways)]
    return pd.DataFrame(
        {
            "doc_id": leaves["doc_id"].astype("Int64"),
            "leaf": leaves["digest"],
            "subroot": route["subroot"].iloc[0],
            "root": root,
            "proof_sha256": [_hash("".join(step[1:] for step in way)) for way in ways],
            "folded_root": folded,
            "verified": [f == root for f in folded],
        }
    )
