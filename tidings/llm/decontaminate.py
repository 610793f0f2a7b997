"""Find benchmark questions and answers inside documents.

The benchmark's word windows form one Aho-Corasick automaton.  Each document is
normalised to lower-case words with single spaces and scanned once; hits are
mapped back to character offsets of the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.models import held_model
from tidings.llm.words import byte_class, split_words
from tidings.session import new_run_dir

# Digits, letters a-z and every non-ASCII character make words.
_WORD = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_NORMAL = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if _WORD[b] else 0x20 for b in range(256)
)
BLOCK_CHARACTERS = 8_000_000

HITS = "doc_id long, text string, n_words long, hits array<struct<start:long,end:long>>, n_hit long, item_ids array<string>"


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split()


def _automaton(items: tuple[tuple[str | None, str | None], ...], window: int) -> ahocorasick.Automaton:
    """Every window's words, with a space on either side, to its length and items."""
    windows: dict[str, tuple[int, set]] = defaultdict(lambda: (0, set()))
    for item, text in items:
        words = normal_words(text)
        for start in range(max(1, len(words) - window + 1) if words else 0):
            part = words[start : start + window]
            key = b" ".join([b"", *part, b""]).decode("latin-1")
            windows[key] = (len(part), windows[key][1] | {item})
    automaton = ahocorasick.Automaton()
    for key, value in windows.items():
        automaton.add_word(key, value)
    automaton.make_automaton()
    return automaton


def _scan(frame: DataFrame, items: list, window: int) -> DataFrame:
    """Add one block of items' hits to ``frame``, which has the ``HITS`` columns."""
    shared = frame.sparkSession.sparkContext.broadcast(tuple(items))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = held_model(_automaton, shared.value, window)
        for batch in batches:
            rows = []
            for doc, text, _, hits, _, names in zip(*(c for c in batch.columns), strict=True):
                rows.append(_mark(automaton, text, hits.as_py(), names.as_py()))
            columns = [batch.column(0), batch.column(1)]
            for k, kind in enumerate(batch.schema.types[2:]):
                columns.append(pa.array([row[k] for row in rows], kind))
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return frame.mapInArrow(run, HITS)


def _mark(automaton: ahocorasick.Automaton, text: pa.Scalar, hits: list, names: list) -> tuple:
    """Word count, merged hit spans in characters, hit words and item ids of one text."""
    words = normal_words(text.as_py())
    found = []
    if words and len(automaton):
        line = b" ".join([b"", *words, b""]).decode("latin-1")
        found = list(automaton.iter(line))
    if not found and not hits:
        return len(words), [], 0, []
    spans = split_words(pa.array([text.as_py()]), ~_WORD)
    characters = np.cumsum((spans.data & 0xC0) != 0x80)
    starts, ends = characters[spans.starts] - 1, characters[spans.ends - 1]
    hit = np.zeros(len(words) + 1, bool)
    for span in hits:
        hit[np.searchsorted(starts, span["start"]) : np.searchsorted(ends, span["end"]) + 1] = True
    items = set(names)
    if found:
        spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 0x20)
        for end, (length, ids) in found:
            last = int(np.searchsorted(spaces, end))
            hit[last - length : last] = True
            items |= ids
    edges = np.flatnonzero(np.diff(np.concatenate(([False], hit)).astype(np.int8)))
    merged = [
        {"start": int(starts[a]), "end": int(ends[b - 1])}
        for a, b in zip(edges[::2], edges[1::2], strict=True)
    ]
    return len(words), merged, int(hit.sum()), sorted(i for i in items if i is not None)


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Mark the words of each document that lie in a benchmark window.

    Takes ``documents (doc_id, text, ...)`` and ``benchmark (item_id, text)``
    and returns ``doc_id, text, n_words, hits, n_hit, item_ids``.  A window is
    ``window`` consecutive words of an item, or the whole item if it has fewer.
    ``hits`` are merged character spans of the original text, end exclusive,
    and ``item_ids`` the items found, as sorted strings.  Null texts have no
    words.  An item without an id marks words but isn't listed.  With no items,
    nothing is hit.

    The benchmark goes to every executor in blocks of ``BLOCK_CHARACTERS``, so
    its size is bounded; more blocks mean more passes over the documents.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_CHARACTERS) or 1
    frame = documents.select(F.col("doc_id").cast("long"), "text").selectExpr(
        "doc_id",
        "text",
        "0L n_words",
        "cast(array() as array<struct<start:long,end:long>>) hits",
        "0L n_hit",
        "cast(array() as array<string>) item_ids",
    )
    work = new_run_dir(spark, "benchmark-hits") if blocks > 1 else ""
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        frame = _scan(frame, [tuple(row) for row in part.toLocalIterator()], window)
        if block + 1 < blocks:
            frame.write.parquet(f"{work}/{block}")
            frame = spark.read.parquet(f"{work}/{block}")
    return frame


def contamination_report(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` of every
    document: how much of it repeats the benchmark, and a digest of the
    comma-joined ids of the items it repeats."""
    return benchmark_hits(documents, benchmark, window).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "hits",
    )
