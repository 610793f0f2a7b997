"""Hard negatives for contrastive training, by exact integer inner products.

For an anchor vector, its positives are the closest vectors of its own label.  A
hard negative has another label and scores nearly as high as a positive.

All anchors are compared with all vectors.  A task packs one component of
thousands of candidates into a single wide integer, each in a field of its own.
Multiplying that integer by the anchor's component scores all of these candidates
at once, so an anchor takes one multiplication per component.  Components are
shifted to be non-negative first, so no field borrows from the next, and fields
are wide enough for the whole sum, so scores are exact.

Anchors are sent to the tasks in blocks of ``ANCHORS``; that bounds what is
broadcast, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.operators.dedup import first_per_key
from tidings.session import new_run_dir

ANCHORS = 20_000
CANDIDATES = 4_096

_FOUND = "anchor_id long, slot int, found_id long, score long"


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """The first ``negatives`` hard negatives of every anchor and positive.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.  A component ``x``
    counts as ``floor(scale * x)``.  Higher scores come first, ties go by smaller
    ``vec_id``.  A negative scores at most as high as the positive and at least
    ``least_percent`` percent as high.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  An anchor without positives, or a positive without hard
    negatives, has no rows.

    Rows with a null id, label or vector, or with a null or non-finite component,
    take no part.  A vector that is shorter than others counts as filled up with
    zeros.  Rows that repeat an id are rows of their own, but never partners of each
    other; only one of them is an anchor.  A score beyond 64 bits is an error.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    components = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    columns = [F.col("vec_id").cast("long"), F.col("label").cast("long"), components.alias("parts")]
    rows = usable.select(*columns)
    anchors = first_per_key(usable.where(is_anchor).select(*columns), ["vec_id"], ["label", "parts"])

    spark = vectors.sparkSession
    work = new_run_dir(spark, "hard-negatives")
    remaining = anchors.toLocalIterator()
    for number in count():
        block = [_Anchor(a.vec_id, a.label, a.parts) for a in islice(remaining, ANCHORS)]
        if number and not block:
            return spark.read.parquet(f"{work}/*")
        found: dict[int, list] = {}
        for row in _best(rows, block, positives, _positives_wanted).collect():
            found.setdefault(row.anchor_id, []).append((row.rank, row.found_id, row.score))
        for anchor in block:
            anchor.positives = [p[1:] for p in sorted(found.get(anchor.vec_id, []))]
        pairs = spark.createDataFrame(
            [(a.vec_id, slot, *p) for a in block for slot, p in enumerate(a.positives)],
            "anchor_id long, slot int, positive_id long, positive_score long",
        )
        near = _best(rows, block, negatives, _negatives_wanted(least_percent))
        near.join(pairs, ["anchor_id", "slot"]).select(
            "anchor_id",
            "positive_id",
            "rank",
            F.col("found_id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        ).write.parquet(f"{work}/{number}")


@dataclass
class _Anchor:
    vec_id: int
    label: int
    parts: list[int]
    positives: Sequence[tuple[int, int]] = ()  # id and score, best first


# What is wanted of an anchor: whether of its own label, the least and the highest score.
_Wanted = tuple[bool, int | None, int | None]


def _positives_wanted(anchor: _Anchor) -> list[_Wanted]:
    return [(True, None, None)]


def _negatives_wanted(least_percent: int) -> Callable[[_Anchor], list[_Wanted]]:
    def wanted(anchor: _Anchor) -> list[_Wanted]:
        return [(False, -(-least_percent * score // 100), score) for _, score in anchor.positives]

    return wanted


def _best(
    rows: DataFrame, anchors: list[_Anchor], k: int, wanted: Callable[[_Anchor], list[_Wanted]]
) -> DataFrame:
    """The ``k`` best rows for everything that is wanted of each anchor, by ``slot``
    in the order wanted.  Each task sends on its own ``k`` best only."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [(a, slot, *w, []) for a in shared.value for slot, w in enumerate(wanted(a))]
        for batch in batches:
            for start in range(0, batch.num_rows, CANDIDATES):
                _search_block(_Packed(batch.slice(start, CANDIDATES)), searches, k)
        found = [(s[0].vec_id, s[1], vec_id, -score) for s in searches for score, vec_id in s[-1]]
        columns = list(zip(*found)) or [[]] * 4
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], ["anchor_id", "slot", "found_id", "score"]
        )

    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "found_id")
    found = rows.mapInArrow(search, _FOUND)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(block: _Packed, searches: list[tuple], k: int) -> None:
    """Bring the best rows of each search up to date with a block of candidates."""
    scored = None
    for anchor, _, own_label, least, highest, best in searches:
        if anchor is not scored:
            scores, scored = block.scores(anchor.parts), anchor
            same, other = block.labels == anchor.label, block.ids != anchor.vec_id
        fits = (same if own_label else ~same) & other
        if least is not None:
            fits &= (scores >= least) & (scores <= highest)
        if len(best) == k:
            fits &= scores >= -best[-1][0]
        places = np.flatnonzero(fits)
        if len(places) > k:
            least_kept = np.partition(scores[places], -k)[-k]
            places = places[scores[places] >= least_kept]
            places = places[np.lexsort((block.ids[places], -scores[places]))[:k]]
        if len(places):
            best += [(-int(scores[p]), int(block.ids[p])) for p in places]
            best.sort()
            del best[k:]


class _Packed:
    """A block of candidates, with each component of all of them in one integer."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
        self.labels = batch.column("label").to_numpy(zero_copy_only=False)
        parts = batch.column("parts")
        lengths = parts.value_lengths().to_numpy(zero_copy_only=False)
        table = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
        table[np.arange(table.shape[1]) < lengths[:, None]] = parts.flatten().to_numpy()
        self.least = int(table.min(initial=0))
        self.highest = int(table.max(initial=0)) - self.least
        self.shifted = np.ascontiguousarray((table - self.least).T).astype(np.uint64)
        self.sums = self.shifted.sum(axis=0, dtype=np.uint64).view(np.int64)
        self.packed: dict[int, list[int]] = {}

    def _fields(self, width: int) -> list[int]:
        """One wide integer per component, with fields of ``width`` bytes."""
        if width not in self.packed:
            fields = np.zeros((*self.shifted.shape, width), np.uint8)
            low = self.shifted.astype("<u8").view(np.uint8).reshape(*self.shifted.shape, 8)
            fields[:, :, : min(width, 8)] = low[:, :, :width]
            self.packed[width] = [int.from_bytes(row.tobytes(), "little") for row in fields]
        return self.packed[width]

    def scores(self, anchor: list[int]) -> np.ndarray:
        """Exact inner products of the candidates with an anchor."""
        anchor = anchor[: len(self.shifted)]
        shift = min(anchor, default=0)
        factors = [a - shift for a in anchor]
        bits = (sum(factors) * self.highest).bit_length()
        width = 4 if bits <= 32 else 8 if bits <= 64 else 16 * -(-bits // 128)
        total = sum(f * p for f, p in zip(factors, self._fields(width)) if f)
        raw = total.to_bytes(len(self.ids) * width, "little")
        # (a + s)(c + t) = ac + s(c + t) + ta: take the shifts out again.
        fixed = self.least * sum(anchor)
        if width <= 8:
            fields = np.frombuffer(raw, f"<u{width}").astype(np.int64)
            if abs(shift) * self.highest * len(anchor) + abs(fixed) < 2**62 and bits < 62:
                return fields + shift * self._sums(len(anchor)) + fixed
        products = [int.from_bytes(raw[i : i + width], "little") for i in range(0, len(raw), width)]
        sums = self.shifted[: len(anchor)].astype(object).sum(axis=0)
        return np.array([p + shift * int(s) + fixed for p, s in zip(products, sums)], np.int64)

    def _sums(self, length: int) -> np.ndarray:
        if length == len(self.shifted):
            return self.sums
        return self.shifted[:length].sum(axis=0, dtype=np.uint64).view(np.int64)
