"""Delete passages that a document shares with an earlier one.

Documents meet through the hashes of their lines and of neighbouring lines:
each later holder is paired with the first document that has the same one, so
a line that thousands of documents hold makes thousands of pairs, not millions.
A pair's lines are aligned with patience diff, and aligned common blocks that
are long enough are deleted from the later document.  Shared lines outside these
blocks, such as those of a passage that either document repeats, are then matched
with every place of the earlier document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.session import new_run_dir

LEAST_CHARACTERS = 200


def patience_blocks(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int, int]]:
    """Aligned common blocks of two line sequences as ``(start in a, start in b, length)``.

    Lines that occur once in both are anchors; the longest run of anchors in
    the order of both stays.  Blocks grow from the anchors over equal lines,
    and the gaps between blocks are aligned the same way.
    """
    blocks, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        low_a, high_a, low_b, high_b = gaps.pop()
        once_a = Counter(a[low_a:high_a])
        once_b = Counter(b[low_b:high_b])
        place = {v: k for k, v in enumerate(b[low_b:high_b], low_b) if once_b[v] == 1}
        anchors = [(k, place[v]) for k, v in enumerate(a[low_a:high_a], low_a) if once_a[v] == 1 and v in place]
        if not anchors:
            continue
        tops: list[int] = []
        ends: list[int] = []
        before: list[int] = []
        for k, (_, at) in enumerate(anchors):
            pile = bisect_left(tops, at)
            before.append(ends[pile - 1] if pile else -1)
            tops[pile : pile + 1] = [at]
            ends[pile : pile + 1] = [k]
        chain, k = [], ends[-1]
        while k >= 0:
            chain.append(anchors[k])
            k = before[k]
        from_a, from_b = low_a, low_b
        for at_a, at_b in reversed(chain):
            if at_a < from_a or at_b < from_b:
                continue
            start, stop = 0, 1
            while at_a + start > from_a and at_b + start > from_b and a[at_a + start - 1] == b[at_b + start - 1]:
                start -= 1
            while at_a + stop < high_a and at_b + stop < high_b and a[at_a + stop] == b[at_b + stop]:
                stop += 1
            gaps.append((from_a, at_a + start, from_b, at_b + start))
            blocks.append((at_a + start, at_b + start, stop - start))
            from_a, from_b = at_a + stop, at_b + stop
        gaps.append((from_a, high_a, from_b, high_b))
    joined: list[tuple[int, int, int]] = []
    for block in sorted(blocks):
        if joined and joined[-1][0] + joined[-1][2] == block[0] and joined[-1][1] + joined[-1][2] == block[1]:
            joined[-1] = (*joined[-1][:2], joined[-1][2] + block[2])
        else:
            joined.append(block)
    return joined


def common_runs(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """The longest runs of ``b`` that occur anywhere in ``a``, as ``(start in b, length)``.

    Runs may overlap, and none lies inside another.  A suffix automaton of ``a``
    finds them in time linear in both lengths, however often lines repeat.
    """
    steps: list[dict[int, int]] = [{}]
    links, lengths, last = [-1], [0], 0
    for value in a:
        new, state = len(steps), last
        steps.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        while state >= 0 and value not in steps[state]:
            steps[state][value] = new
            state = links[state]
        if state >= 0:
            target = steps[state][value]
            if lengths[target] != lengths[state] + 1:
                copy = len(steps)
                steps.append(steps[target].copy())
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                while state >= 0 and steps[state].get(value) == target:
                    steps[state][value] = copy
                    state = links[state]
                links[target] = target = copy
            links[new] = target
        last = new
    runs, state, length = [], 0, 0
    for end, value in enumerate(b):
        if length and value not in steps[state]:
            runs.append((end - length, length))
        while state and value not in steps[state]:
            state = links[state]
            length = lengths[state]
        if value in steps[state]:
            state = steps[state][value]
            length += 1
    if length:
        runs.append((len(b) - length, length))
    return runs


def _aligned(pairs: DataFrame, least: int) -> DataFrame:
    """``doc_id, line`` for every line of a long enough block, from pairs with
    both documents' line hashes and the later one's line lengths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, lines = [], []
            for doc, later, sizes, earlier in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found: set[int] = set()
                for _, start, length in patience_blocks(earlier, later):
                    if sum(sizes[start : start + length]) >= least:
                        found.update(range(start, start + length))
                held = set(earlier)
                if any(line in held and k not in found for k, line in enumerate(later)):
                    for start, length in common_runs(earlier, later):
                        if sum(sizes[start : start + length]) >= least:
                            found.update(range(start, start + length))
                docs += [doc] * len(found)
                lines += found
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(lines, pa.int32())], ["doc_id", "line"]
            )

    return pairs.mapInArrow(run, "doc_id long, line int")


def without_shared_blocks(documents: DataFrame, least: int = LEAST_CHARACTERS) -> DataFrame:
    """The documents with ``text`` freed of passages that an earlier one has, and
    ``removed_lines`` with the line numbers deleted.

    Takes ``documents (doc_id, text, ...)`` with distinct ``doc_id``; earlier
    means a smaller one.  A block counts if its lines have ``least`` characters
    or more together.  The first holder of a line always keeps it, with its repeats;
    a later document loses every copy.  All other columns are kept; a null text stays
    null.  A document that loses every line has an empty text.
    """
    spark = documents.sparkSession
    path = new_run_dir(spark, "shared-lines")
    split = F.split("text", "\n", -1)
    documents.where("text is not null").select(
        F.col("doc_id").cast("long"),
        F.transform(split, lambda line: F.xxhash64(line)).alias("hashes"),
        F.transform(split, F.length).alias("sizes"),
    ).write.parquet(f"{path}/lines")
    lines = spark.read.parquet(f"{path}/lines")

    keys = lines.select(
        "doc_id",
        F.explode(
            F.expr(
                "array_distinct(concat("
                "  filter(hashes, (h, i) -> sizes[i] > 0),"
                "  filter(zip_with(hashes, slice(hashes, 2, size(hashes)), (h, next) -> xxhash64(h, next)),"
                "         (h, i) -> i + 1 < size(hashes))))"
            )
        ).alias("key"),
    )
    first = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    pairs = keys.join(first, "key").where("doc_id != first").select("doc_id", "first").distinct()
    earlier = lines.select(F.col("doc_id").alias("first"), F.col("hashes").alias("earlier"))
    removed = (
        _aligned(
            pairs.join(lines, "doc_id")
            .join(earlier, "first")
            .select("doc_id", "hashes", "sizes", "earlier"),
            least,
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("line")).alias("removed_lines"))
        .withColumnRenamed("doc_id", "removed_from")
    )
    texts = documents.drop("removed_lines", "removed_from")
    rest = F.filter(split, lambda line, k: ~F.array_contains("removed_lines", k))
    text = F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n"))
    return texts.join(removed, F.col("doc_id") == F.col("removed_from"), "left").select(
        *(text.alias(c) if c == "text" else F.col(c) for c in texts.columns),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
    )
