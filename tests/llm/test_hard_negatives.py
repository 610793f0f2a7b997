import math
import random

import pytest
from pyspark.sql import functions as F

from tidings.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string, rank int"


def made_vectors():
    rng = random.Random(3)
    common = [rng.uniform(-1, 1) for _ in range(8)]
    rows = [(k, rng.randrange(3), [x + rng.uniform(-0.3, 0.3) for x in common]) for k in range(300)]
    rows += [(300 + k, k % 3, common) for k in range(60)]
    rows += [
        (400, None, common), (410, 1, None), (420, 1, [*common[:7], None]), (430, 1, [*common[:7], math.nan]),
        (440, 1, [*common[:7], math.inf]), (450, 1, []), (460, 1, common[:3]), (470, 2, [0.0] * 8), (480, 7, common),
        (480, 7, common), (490, 1, [-x for x in common]), (None, 1, common),
    ]
    return rows


def expected(rows, keep=5, least=80):
    usable = []
    for vec, label, parts in rows:
        if None not in (vec, label, parts) and all(x is not None and math.isfinite(x) for x in parts):
            usable.append((vec, label, [math.floor(256 * x) for x in parts]))
    out, seen = [], set()
    for anchor, own, parts in usable:
        if anchor % 10 or anchor in seen:
            continue
        seen.add(anchor)
        scored = sorted((-sum(a * b for a, b in zip(parts, p)), v, label) for v, label, p in usable if v != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == own][:keep]:
            near = [s for s in scored if s[2] != own and -least * minus <= -100 * s[0] <= -100 * minus]
            out += [(anchor, positive, k + 1, s[1], -minus, -s[0]) for k, s in enumerate(near[:keep])]
    return sorted(out)


def mined(frame):
    return sorted(tuple(r) for r in hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect())


@pytest.mark.parametrize("anchors", [20_000, 17])
def test_equals_all_pairs(spark, monkeypatch, anchors):
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    frame = spark.createDataFrame([(*r, "s", 1) for r in made_vectors()], SCHEMA).repartition(3)
    stored = [(r["vec_id"], r["label"], r["embedding"]) for r in frame.collect()]
    assert mined(frame) == expected(stored)


@pytest.mark.parametrize("size", [1.0, 1e4, 1e6])
def test_wide_fields_are_exact(spark, size):
    """Large components need fields of more than 32, then more than 64 bits."""
    rng = random.Random(5)
    rows = [(k, k % 2, [rng.uniform(-size, size) for _ in range(5)], "", 0) for k in range(80)]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert mined(frame) == expected([(r["vec_id"], r["label"], r["embedding"]) for r in frame.collect()])


def test_an_empty_table_has_no_negatives(spark):
    assert mined(spark.createDataFrame([], SCHEMA)) == []
