"""Near-duplicate documents by an inverted join over MinHash coordinates.

Each distinct shingle set gets a signature of ``COORDINATES`` minimum hashes
and is posted under each (coordinate, value) pair of the signature's prefix.
A pair of similar documents agrees on most coordinates, so it meets in at least
one prefix posting.  Short postings are merged in full.  In long postings, which
large groups of copies make, each document is first paired with a few central
ones, which joins most of a group by work linear in its size.  Pairs keep their
place when enough of the whole signatures' coordinates collide, and links are
confirmed on the full sets.  In long postings that still hold more than one group
all members are then compared across the groups, first by their signatures, and
those with enough collisions on their full sets; the largest postings are first
split by keys of several coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.operators.components import connected_components
from tidings.llm.words import mix, shingle_hashes, split_words, text_slices
from tidings.session import new_run_dir

COORDINATES = 64
PREFIX = 16
SHORT_POSTING = 64
PIVOTS = 6
# Long postings with more pairs across groups than this are split by keys of so
# many coordinates, one width after the other.
MOST_PAIRS = 4_000_000
KEY_WIDTHS = (3, 6)
# Bounds of a block of members that one task compares with another block.
BLOCK_MEMBERS = 512
BLOCK_SHINGLES = 1_000_000
# Most bits of the filter that finds the texts of given documents, 4 MB in all.
FILTER_BITS = 1 << 25

_MULTIPLIERS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def match_threshold(percent: int, coordinates: int = COORDINATES, risk: float = 1e-7) -> int:
    """The most collisions to ask for such that a pair with exactly ``percent``
    similarity has fewer with a probability under ``risk``."""
    p, below = percent / 100, 0.0
    for k in range(coordinates + 1):
        below += comb(coordinates, k) * p**k * (1 - p) ** (coordinates - k)
        if below > risk:
            return k
    return coordinates


def signatures(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, signature`` of every document.

    ``n_shingles`` counts distinct shingles.  ``set_key`` is equal for equal
    sets.  A text that is null or has no word has 0 shingles and null for both.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import blake2b

        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for start, stop in text_slices(texts):
                hashes, first = shingle_hashes(
                    split_words(texts.slice(start, stop - start)), width
                )
                filled = np.flatnonzero(np.diff(first))
                sizes = np.zeros(stop - start, np.int64)
                keys: list[bytes | None] = [None] * (stop - start)
                for row in filled:
                    distinct = np.unique(hashes[first[row] : first[row + 1]])
                    sizes[row] = len(distinct)
                    keys[row] = blake2b(distinct.tobytes(), digest_size=16).digest()
                least = np.empty((len(filled), COORDINATES), np.uint32)
                if len(filled):
                    for k, factor in enumerate(_MULTIPLIERS):
                        values = (hashes * factor) >> np.uint64(32)
                        least[:, k] = np.minimum.reduceat(values, first[filled])
                ends = np.zeros(stop - start + 1, np.int32)
                ends[filled + 1] = COORDINATES
                lists = pa.ListArray.from_arrays(
                    pa.array(np.cumsum(ends, dtype=np.int32)), pa.array(least.ravel().view(np.int32))
                )
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(start, stop - start), pa.array(sizes), pa.array(keys, pa.binary()), lists],
                    ["doc_id", "n_shingles", "set_key", "signature"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, signature array<int>"
    )


def coordinate_postings(sets: DataFrame, coordinates: int) -> DataFrame:
    """``posting, doc_id, n_shingles``: every set under each pair of coordinate
    number and value among the first ``coordinates`` of its signature."""
    return sets.select(
        "doc_id", "n_shingles", F.posexplode(F.slice("signature", 1, coordinates)).alias("k", "value")
    ).select(
        F.shiftleft(F.col("k").cast("long"), 32)
        .bitwiseOR(F.col("value").cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))
        .alias("posting"),
        "doc_id",
        "n_shingles",
    )


def _size_ratio(a: str, b: str) -> str:
    """The smaller of two set sizes over the larger: their similarity is never above it."""
    return f"least({a}, {b}) / greatest({a}, {b})"


def candidate_pairs(
    postings: DataFrame, sets: DataFrame, path: str, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Pairs of sets that share a posting, each pair once.

    First all pairs ``a < b`` of the postings with up to ``SHORT_POSTING``
    members, then, for longer postings, each member ``a`` with each pivot
    ``b``: the most central members (those whose coordinates most others share)
    and the smallest ones.  Pairs whose sizes alone rule out ``percent``
    similarity are left out, and pivots over four times as large or small.
    """
    sizes = postings.groupBy("posting").agg(F.count("*").alias("size")).where("size > 1")
    postings.join(sizes, "posting").write.parquet(path)
    shared = postings.sparkSession.read.parquet(path)

    members = (
        shared.where(F.col("size") <= SHORT_POSTING)
        .groupBy("posting")
        .agg(F.sort_array(F.collect_set(F.struct("doc_id", "n_shingles"))).alias("members"))
        .select("members")
        .distinct()
    )
    partners = F.expr(
        "filter(slice(members, at + 2, size(members)),"
        f" b -> 100 * {_size_ratio('a.n_shingles', 'b.n_shingles')} >= {percent - 0.001})"
    )
    merged = (
        members.select("members", F.posexplode("members").alias("at", "a"))
        .select("a", F.explode(partners).alias("b"))
        .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"))
    )

    long = shared.where(F.col("size") > SHORT_POSTING).select("posting", "doc_id", "n_shingles")
    crowd = sets.join(long.select("doc_id").distinct(), "doc_id", "left_semi")
    whole = coordinate_postings(crowd, COORDINATES).withColumnRenamed("posting", "at")
    central = (
        whole.join(whole.groupBy("at").agg(F.count("*").alias("size")), "at")
        .groupBy("doc_id")
        .agg(F.sum("size").alias("weight"))
    )
    long.join(central, "doc_id").write.parquet(f"{path}-long")
    long = postings.sparkSession.read.parquet(f"{path}-long")

    def first(order: str) -> DataFrame:
        rank = F.expr(f"row_number() over (partition by posting order by {order})")
        return (
            long.withColumn("rank", rank)
            .where(F.col("rank") <= PIVOTS)
            .select("posting", F.col("doc_id").alias("b"), F.col("n_shingles").alias("b_shingles"))
        )

    pivots = first("weight desc, n_shingles, doc_id").union(first("n_shingles, weight desc, doc_id"))
    pivots = pivots.groupBy("posting").agg(
        F.sort_array(F.collect_set(F.struct("b", "b_shingles"))).alias("pivots")
    )
    # Members of a group of copies share many postings and their pivots, so a
    # member's pivots are gathered before they become pairs.
    others = F.expr(
        "filter(array_distinct(flatten(pivots)),"
        f" p -> p.b != doc_id and 4 * {_size_ratio('n_shingles', 'p.b_shingles')} >= 1)"
    )
    skipped = (
        long.join(pivots, "posting")
        .groupBy("doc_id", "n_shingles")
        .agg(F.collect_set("pivots").alias("pivots"))
        .select(F.col("doc_id").alias("a"), F.explode(others).alias("p"))
        .select("a", "p.b")
    )
    return merged.distinct(), skipped


def brief_signature() -> Column:
    """The lowest byte of each coordinate.

    Different values agree there in one case of 256, so a comparison of these
    bytes misses no collision.
    """
    return F.transform("signature", lambda v: (v.bitwiseAND(F.lit(255)) - 128).cast("tinyint"))


def count_collisions(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b, collisions``: on how many coordinates the two brief signatures agree."""
    left = sets.select(F.col("doc_id").alias("a"), brief_signature().alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), brief_signature().alias("right"))
    same = F.expr("size(filter(zip_with(left, right, (x, y) -> x = y), same -> same))")
    return pairs.join(left, "a").join(right, "b").select("a", "b", same.alias("collisions"))


def texts_of(ids: DataFrame, documents: DataFrame) -> DataFrame:
    """``doc_id, text`` of all documents in ``ids (doc_id)`` and a few others.

    A join by id would shuffle every text.  Here each task checks its own texts
    against a bitmap of hashed ids, with 16 bits an id up to ``FILTER_BITS``;
    documents whose hash meets another one's come along.
    """
    bits = min(FILTER_BITS, 16 * ids.count() + 1)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    bitmaps = ids.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap")
    )
    byte = F.expr("cast(conv(hex(substring(bitmap, cast(bit div 8 as int) + 1, 1)), 16, 10) as int)")
    return (
        documents.select(F.col("doc_id").cast("long"), "text")
        .withColumn("bucket", F.bitmap_bucket_number(place))
        .withColumn("bit", F.bitmap_bit_position(place))
        .join(F.broadcast(bitmaps), "bucket")
        .where(F.getbit(byte, F.expr("cast(bit % 8 as int)")) == 1)
        .select("doc_id", "text")
    )


def with_texts(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right")), "b")
        .select("a", "b", "left", "right")
    )


def _set_pairs(
    left: pa.Array, right: pa.Array, width: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row number and both distinct shingle sets of each pair of texts."""
    for start, stop in text_slices(left):
        a, at = shingle_hashes(split_words(left.slice(start, stop - start)), width)
        for row in range(start, stop):
            b, _ = shingle_hashes(split_words(right.slice(row, 1)), width)
            yield row, np.unique(a[at[row - start] : at[row - start + 1]]), np.unique(b)


def similar_pairs(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets have at least ``percent`` similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for row, x, y in _set_pairs(batch.column(2), batch.column(3), width):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep[row] = 100 * both >= percent * (len(x) + len(y) - both)
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep))

    return with_texts(pairs, documents).mapInArrow(run, "a long, b long")


def key_count(percent: int, taken: int, risk: float = 1e-5) -> int:
    """How many keys of ``taken`` coordinates each make two sets with ``percent``
    similarity share none with a probability under ``risk``."""
    p, n = percent / 100, 1
    chances = [
        (comb(COORDINATES, k) * p**k * (1 - p) ** (COORDINATES - k), comb(k, taken) / comb(COORDINATES, taken))
        for k in range(COORDINATES + 1)
    ]
    while sum(chance * (1 - same) ** n for chance, same in chances) > risk and n < 1000:
        n += 1
    return n


def _joint_keys(percent: int, taken: int) -> Column:
    """An array of hashes, each of ``taken`` coordinates of the signature."""
    draw = np.random.default_rng(taken)
    picks = [draw.choice(COORDINATES, taken, replace=False) for _ in range(key_count(percent, taken))]
    return F.array(
        *(F.xxhash64(F.lit(n), *(F.col("signature")[int(k)] for k in pick)) for n, pick in enumerate(picks))
    )


def mixed_postings(long: DataFrame, sets: DataFrame, groups: DataFrame, path: str, percent: int) -> DataFrame:
    """Members of the long postings that hold more than one group, with the
    posting's largest group as ``home`` and the sizes of both parts.

    Two similar sets of different groups meet in at least one of them.
    """
    spark, parts = sets.sparkSession, []
    for step in range(len(KEY_WIDTHS) + 1):
        named = long.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        mixed = (
            named.groupBy("posting", "component")
            .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
            .groupBy("posting")
            .agg(
                F.sum("n").alias("size"),
                F.sum("shingles").alias("shingles"),
                F.max(F.struct("n", "component", "shingles")).alias("most"),
            )
            .where("most.n < size")
            .select(
                "posting",
                F.col("most.component").alias("home"),
                F.col("most.n").alias("home_size"),
                F.col("most.shingles").alias("home_shingles"),
                F.expr("size - most.n").alias("rest_size"),
                F.expr("shingles - most.shingles").alias("rest_shingles"),
            )
        )
        named.join(mixed, "posting").write.parquet(f"{path}-{step}")
        named = spark.read.parquet(f"{path}-{step}")
        large = F.expr(f"rest_size * (home_size + rest_size) > {MOST_PAIRS}")
        if step == len(KEY_WIDTHS) or named.where(large).isEmpty():
            parts.append(named)
            break
        parts.append(named.where(~large))
        crowd = sets.join(named.where(large).select("doc_id").distinct(), "doc_id", "left_semi")
        keys = _joint_keys(percent, KEY_WIDTHS[step])
        long = crowd.select(F.explode(keys).alias("posting"), "doc_id", "n_shingles")
    return reduce(DataFrame.unionByName, (part.withColumn("step", F.lit(k)) for k, part in enumerate(parts)))


def shingle_sets(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id, shingles``: the distinct shingle hashes of every document, as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for start, stop in text_slices(texts):
                hashes, first = shingle_hashes(split_words(texts.slice(start, stop - start)), width)
                found = [np.unique(hashes[i:j]).tobytes() for i, j in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(start, stop - start), pa.array(found, pa.binary())], ["doc_id", "shingles"]
                )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles binary")


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets have in common."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    start = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    length = np.diff(np.append(start, len(values)))
    # Values with the same holders, such as those of one passage, count as one column.
    holders = np.add.reduceat(mix(owner.astype(np.uint64)), start)
    _, column, weight = np.unique(holders, return_index=True, return_counts=True)
    column, weight = column[length[column] > 1], weight[length[column] > 1]
    both = np.zeros((n, n), np.float32)
    for low in range(0, len(column), 4096):
        part = column[low : low + 4096]
        sizes = length[part]
        place = np.repeat(np.arange(len(part)), sizes)
        within = np.arange(len(place)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        has = np.zeros((n, len(part)), np.float32)
        has[owner[np.repeat(start[part], sizes) + within], place] = 1
        both += (has * weight[low : low + 4096].astype(np.float32)) @ has.T
    both[np.arange(n), np.arange(n)] = [len(s) for s in sets]
    return both


def block_pairs(members: DataFrame) -> DataFrame:
    """Each member of a posting once for every pair of blocks that it takes part in.

    Members outside the posting's largest group meet all others; those of the
    largest group, already one group, meet only the blocks outside it.
    """

    def blocks(part: str) -> str:
        return (
            f"cast(ceil(greatest({part}_size / {BLOCK_MEMBERS}, {part}_shingles / {BLOCK_SHINGLES})) as int)"
        )

    spread = F.expr("pmod(xxhash64(doc_id), if(component = home, homes, rests))").cast("int")
    others = F.expr("filter(sequence(0, if(component = home, rests, rests + homes) - 1), k -> k != block)")
    return (
        members.withColumn("homes", F.expr(blocks("home")))
        .withColumn("rests", F.expr(blocks("rest")))
        .withColumn("block", spread + F.expr("if(component = home, rests, 0)"))
        .withColumn("other", F.explode(others))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("homes", "rests", "block", "other")
    )


def colliding_members(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``step, posting, low, high, doc_id, component``: the members of each pair
    of blocks whose signature has enough collisions with one of another group.

    Two sets that agree on several coordinates share as many postings; only the
    posting of the first one counts them.
    """
    enough = match_threshold(percent)

    def run(table: pa.Table) -> pa.Table:
        group = table["component"].to_numpy()
        sizes = table["n_shingles"].to_numpy()
        prefix, brief = (
            table[name].combine_chunks().flatten().to_numpy().reshape(len(group), -1).T.copy()
            for name in ("prefix", "brief")
        )
        open_pairs = group[:, None] != group
        open_pairs &= 100 * np.minimum(sizes[:, None], sizes) >= percent * np.maximum(sizes[:, None], sizes)
        if table["step"][0].as_py() == 0:
            for values in prefix[: table["posting"][0].as_py() >> 32]:
                open_pairs &= values[:, None] != values
        near = np.zeros(len(group), bool)
        rows = np.flatnonzero(open_pairs.any(axis=1))
        if len(rows):
            collisions = np.zeros((len(rows), len(group)), np.uint8)
            for values in brief:
                collisions += values[rows, None] == values
            near[rows] = ((collisions >= enough) & open_pairs[rows]).any(axis=1)
        return table.select(["step", "posting", "low", "high", "doc_id", "component"]).filter(pa.array(near))

    signed = sets.select(
        "doc_id", F.slice("signature", 1, PREFIX).alias("prefix"), brief_signature().alias("brief")
    )
    return (
        block_pairs(members.join(signed, "doc_id"))
        .select("step", "posting", "low", "high", "doc_id", "component", "n_shingles", "prefix", "brief")
        .groupBy("step", "posting", "low", "high")
        .applyInArrow(run, "step int, posting long, low int, high int, doc_id long, component long")
    )


def links_across_groups(near: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links that join the groups in each pair of blocks as far as
    their colliding members are similar on their full sets.

    A pair of blocks gives fewer links than it has members.
    """

    def run(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        group = table["component"].to_numpy().copy()
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        both = common_counts(sets)
        sizes = both.diagonal()
        similar = 100 * both >= percent * (sizes[:, None] + sizes - both)
        links = []
        for row in range(len(ids)):
            near = np.flatnonzero(similar[row] & (group != group[row]))
            others, at = np.unique(group[near], return_index=True)
            links += [(ids[row], ids[k]) for k in near[at]]
            group[np.isin(group, others)] = group[row]
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    return (
        near.join(shingles, "doc_id")
        .groupBy("step", "posting", "low", "high")
        .applyInArrow(run, "a long, b long")
    )


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets are at least ``percent`` similar.

    Takes ``documents (doc_id, text, ...)`` with distinct ``doc_id`` and returns
    ``doc_id, n_shingles, component_id, kept``: ``component_id`` is the smallest
    id reachable over links, and ``kept`` marks the one document of each group
    that has it.  A null text or one without words is a group of its own.
    Letters A-Z count as a-z.  An empty table gives an empty result; other
    columns are ignored.
    """
    spark = documents.sparkSession
    work = new_run_dir(spark, "near-duplicates")
    signatures(documents, width).write.parquet(f"{work}/signatures")
    signed = spark.read.parquet(f"{work}/signatures")
    sets = (
        signed.where("set_key is not null")
        .groupBy("set_key")
        .agg(
            F.min_by("signature", "doc_id").alias("signature"),
            F.min("doc_id").alias("doc_id"),
            F.first("n_shingles").alias("n_shingles"),
        )
    )
    sets.write.parquet(f"{work}/sets")
    sets = spark.read.parquet(f"{work}/sets")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    enough = F.col("collisions") >= match_threshold(percent)
    merged, skipped = candidate_pairs(coordinate_postings(sets, PREFIX), sets, f"{work}/postings", percent)
    merged = saved(count_collisions(merged, sets).where(enough), "merged")
    skipped = saved(count_collisions(skipped, sets), "skipped")
    pairs = merged.union(skipped).where(enough)
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    pairs = saved(pairs.distinct(), "matches")
    # Later steps read only the texts of documents that met a similar one.
    met = saved(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "met")
    met = saved(texts_of(met, documents), "texts")
    links = saved(similar_pairs(pairs, met, width, percent), "links")
    groups = connected_components(links, new_run_dir(spark, "near-duplicate-links"))

    long = spark.read.parquet(f"{work}/postings-long").select("posting", "doc_id", "n_shingles")
    groups = groups.select(F.col("node").alias("doc_id"), "component")
    mixed = mixed_postings(long, sets, groups, f"{work}/mixed", percent)
    near = saved(colliding_members(mixed, sets, percent), "colliding")
    crowd = texts_of(saved(near.select("doc_id").distinct(), "crowd"), documents)
    across = links_across_groups(near, shingle_sets(crowd, width), percent)
    groups = connected_components(links.union(saved(across, "across")), work)

    named = (
        sets.select("set_key", "doc_id")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("set_key", F.coalesce("component", "doc_id").alias("component_id"))
    )
    return (
        signed.select("doc_id", "n_shingles", "set_key")
        .join(named, "set_key", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"),
        )
    )
