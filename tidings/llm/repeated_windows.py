"""Remove passages of many words that an earlier document has too.

A window is ``width`` consecutive words.  Comparing windows one by one would send
every word ``width`` times.  Instead each window is given a minimiser: the least
hash among the short runs of words inside it.  Equal windows have equal minimisers,
and neighbouring windows mostly share theirs, so such neighbours travel together,
packed as one string, to the bucket of their minimiser.  A bucket names its windows
by sorting and so compares them exactly.

Only minimisers that several documents have are sent at all.  One that very many
have is dealt over several buckets; the first holders that these find for a window
are then compared once more among themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.llm.words import mix, split_words, text_slices
from tidings.session import new_run_dir

# A minimiser is the hash of this many words (a power of two).
GRAIN = 8
# Windows packed together at most, and packed strings in a bucket on average.
LONGEST = 256
BUCKET = 20_000

_KEYS = ["doc_id", "text_hash"]
_RUNS = "doc_id long, text_hash long, minimiser long, first int, windows int"
_PACKED = "bucket long, dealt boolean, doc_id long, text_hash long, first int, packed string"
_HELD = "doc_id long, text_hash long, first int, windows int, peers binary"
_KEPT = "doc_id long, n_words long, n_removed long, kept_text string"


def without_repeated_windows(documents: DataFrame, width: int = 50) -> DataFrame:
    """Every document without the words of windows that also start in a document
    with a smaller ``doc_id``.

    Returns ``doc_id, n_words, n_removed, kept_text`` for each row of ``documents``,
    where ``kept_text`` has the remaining words with single spaces.  Words are runs of
    characters other than ASCII white space and are compared exactly.  All windows are
    judged on the texts as they are given, so removals don't affect each other.

    A null text has no words, and a text of fewer than ``width`` words loses none.
    Rows without an id lose none either and aren't compared with.  Rows that repeat an
    id don't take words from each other.  Other columns are ignored.
    """
    if width < GRAIN:
        raise ValueError(f"a window has at least {GRAIN} words")
    spark = documents.sparkSession
    work = new_run_dir(spark, "repeated-windows")
    texts = documents.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    _runs(texts.where("doc_id is not null"), width).write.parquet(f"{work}/runs")
    runs = spark.read.parquet(f"{work}/runs")
    holders = runs.groupBy("minimiser").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high")
    )
    holders.where("low < high").select("minimiser", "holders").write.parquet(f"{work}/shared")
    shared = spark.read.parquet(f"{work}/shared")
    buckets = -(-(shared.agg(F.sum("holders")).first()[0] or 1) // BUCKET)

    sent = runs.join(shared, "minimiser").select(*_KEYS, "first", "windows", *_bucket(buckets))
    wanted = _per_document(sent, "first", "windows", "bucket", "dealt")
    packed = _packed(texts.join(wanted, _KEYS, "left"), width)
    held = packed.groupBy("bucket").applyInArrow(lambda table: _compared(table, width), _HELD)
    # Spans that are decided already are groups of their own.
    decided = [F.when(F.col("windows") > 0, F.col(c)) for c in (*_KEYS, "first")]
    earlier = F.min("doc_id").over(Window.partitionBy("peers", *decided))
    repeated = held.withColumn("earlier", earlier).where("windows > 0 or earlier < doc_id")
    repeated = repeated.withColumn("windows", F.greatest("windows", F.lit(1)))
    return _kept(texts.join(_per_document(repeated, "first", "windows"), _KEYS, "left"), width)


def _per_document(rows: DataFrame, *columns: str) -> DataFrame:
    """The rows of each text as one list; a text has no more of them than words."""
    return rows.groupBy(*_KEYS).agg(F.collect_list(F.struct(*columns)).alias("spans"))


def _bucket(buckets: int) -> list[Column]:
    """The bucket of a minimiser's run, and whether other buckets have runs of it too."""
    parts = F.ceil(F.col("holders") / BUCKET)
    part = F.pmod(F.xxhash64(*_KEYS, "first"), parts)
    return [
        F.pmod(F.xxhash64("minimiser", part), F.lit(buckets)).alias("bucket"),
        (parts > 1).alias("dealt"),
    ]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:])


def _minimisers(hashes: np.ndarray, width: int) -> np.ndarray:
    """The minimiser of every window over a sequence of word hashes."""
    factor, reach = 0x9E3779B97F4A7C15, 1
    while reach < GRAIN:
        hashes = hashes[:-reach] * np.uint64(factor) + hashes[reach:]
        factor, reach = factor * factor % 2**64, 2 * reach
    return _least(mix(hashes), width - GRAIN + 1)


def _runs(texts: DataFrame, width: int) -> DataFrame:
    """Runs of neighbouring windows of a text that share their minimiser."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column("text")):
                part = batch.slice(start, stop - start)
                words = split_words(part.column("text"))
                if len(words.starts) < width:
                    continue
                least = _minimisers(words.hashes(fold_case=False), width)
                counts = np.maximum(np.diff(words.first) - width + 1, 0)
                text = np.repeat(np.arange(len(counts)), counts)
                place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
                least = least[words.first[text] + place]
                new = np.ones(len(text), bool)
                new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
                new |= place % LONGEST == 0
                at = np.flatnonzero(new)
                rows = pa.array(text[at])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(rows),
                        part.column("text_hash").take(rows),
                        pa.array(least[at].view(np.int64)),
                        pa.array(place[at].astype(np.int32)),
                        pa.array(np.diff(np.append(at, len(text))).astype(np.int32)),
                    ],
                    ["doc_id", "text_hash", "minimiser", "first", "windows"],
                )

    return texts.mapInArrow(run, _RUNS)


def _packed(texts: DataFrame, width: int) -> DataFrame:
    """The words of each span's windows, from the first to the last, as one string."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column("spans")))
            for start, stop in text_slices(batch.column("text")):
                part = batch.slice(start, stop - start)
                spans = part.column("spans")
                rows = pc.list_parent_indices(spans)
                first, windows, bucket, dealt = spans.flatten().flatten()
                texts = [text.encode().split() for text in part.column("text").to_pylist()]
                strings = [
                    b" ".join(texts[row][a : a + n + width - 1])
                    for row, a, n in zip(rows.to_pylist(), first.to_pylist(), windows.to_pylist())
                ]
                ids = [part.column(key).take(rows) for key in _KEYS]
                yield pa.RecordBatch.from_arrays(
                    [bucket, dealt, *ids, first, pa.array(strings, pa.binary()).cast(pa.string())],
                    ["bucket", "dealt", *_KEYS, "first", "packed"],
                )

    return texts.mapInArrow(run, _PACKED)


def _window_names(words: np.ndarray, width: int) -> np.ndarray:
    """Equal numbers for equal windows: pairs of named neighbours are named in turn,
    so each step doubles the length that a name stands for."""
    names, reach = words.astype(np.int64), 1
    while reach < width:
        step = min(reach, width - reach)
        pairs = names[:-step] * (int(names.max(initial=0)) + 1) + names[step:]
        names, reach = pd.factorize(pairs)[0], reach + step
    return names


def _compared(table: pa.Table, width: int) -> pa.Table:
    """The windows of a bucket that a smaller document has too, as spans.

    Windows whose minimiser has runs in other buckets may have an earlier holder
    there.  Those that no smaller document of this bucket has are returned one by
    one with 0 ``windows`` and, in ``peers``, a digest of their words.
    """
    packed = table.column("packed").combine_chunks()
    split = pc.split_pattern(packed, " ")
    lengths = split.value_lengths().to_numpy()
    codes = pc.dictionary_encode(split.flatten()).indices.to_numpy()
    names = _window_names(codes, width)
    counts = lengths - width + 1
    run = np.repeat(np.arange(len(counts)), counts)
    offset = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    names = names[np.repeat(np.cumsum(lengths) - lengths, counts) + offset]
    doc = table.column("doc_id").to_numpy()[run]

    order = np.lexsort((doc, names))
    opens = np.ones(len(order), bool)
    opens[1:] = names[order[1:]] != names[order[:-1]]
    holder = np.empty(len(order), np.int64)
    holder[order] = doc[order[np.flatnonzero(opens)]][np.cumsum(opens) - 1]
    later = doc > holder

    edge = np.ones(len(run) + 1, bool)
    edge[1:-1] = (later[1:] != later[:-1]) | (run[1:] != run[:-1])
    bounds = np.flatnonzero(edge)
    spans = later[bounds[:-1]]
    start, stop = bounds[:-1][spans], bounds[1:][spans]

    dealt = table.column("dealt").to_numpy()
    undecided = np.flatnonzero(~later & dealt[run])
    peers = []
    for k in np.unique(run[undecided]):
        words = packed[k].as_py().split(" ")
        for at in offset[undecided[run[undecided] == k]]:
            peers.append(sha256(" ".join(words[at : at + width]).encode()).digest())

    at = np.concatenate((start, undecided))
    found = table.select([*_KEYS, "first"]).take(pa.array(run[at]))
    first = found.column("first").to_numpy() + offset[at]
    windows = np.concatenate((stop - start, np.zeros(len(undecided), np.int64)))
    return pa.table(
        {
            "doc_id": found.column("doc_id"),
            "text_hash": found.column("text_hash"),
            "first": first.astype(np.int32),
            "windows": windows.astype(np.int32),
            "peers": pa.array([None] * len(start) + peers, pa.binary()),
        }
    )


def _kept(texts: DataFrame, width: int) -> DataFrame:
    """Each text without the words of its spans' windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                words = (text.as_py() or "").encode().split()
                n_words.append(len(words))
                if spans.is_valid:
                    keep = np.ones(len(words), bool)
                    for span in spans.as_py():
                        keep[span["first"] : span["first"] + span["windows"] + width - 1] = False
                    words = [words[k] for k in np.flatnonzero(keep)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(n_words, pa.int64()),
                    pa.array(n_removed, pa.int64()),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return texts.mapInArrow(run, _KEPT)
