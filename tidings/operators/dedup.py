"""Repeatable one-row-per-key selection.

``dropDuplicates`` keeps an arbitrary row per key.  Where the choice matters
(first sighting of a key), the row is chosen by an explicit order with
``min(struct(order..., payload...))``.  That is an ordinary aggregate:
Spark combines map-side before the shuffle, so a key holding a large share of
the rows costs one partial row per task, not a skewed partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
    latest: bool = False,
) -> DataFrame:
    """One row per ``keys``: the row smallest (or largest) by ``order``.

    Returns ``keys`` followed by ``columns`` (default: all other columns).
    Ties on ``order`` fall to the smallest payload, so the result is repeatable.
    """
    keys = list(keys)
    order = list(order)
    columns = [c for c in (columns or df.columns) if c not in keys]
    payload = [c for c in columns if c not in order]
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in payload])
    pick = F.max(packed) if latest else F.min(packed)
    chosen = df.groupBy(*keys).agg(pick.alias("_pick"))
    out = [F.col(k) for k in keys]
    for c in columns:
        if c in order:
            out.append(F.col(f"_pick.o{order.index(c)}").alias(c))
        else:
            out.append(F.col(f"_pick.{c}").alias(c))
    return chosen.select(*out)
