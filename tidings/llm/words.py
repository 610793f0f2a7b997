"""Vectorised word splitting and hashing of Arrow text columns.

All functions work on the UTF-8 bytes of many texts at once, so a task spends
its time in numpy instead of one Python call per word.  Texts are taken in
slices of half a megabyte, which bounds memory; a single longer text is a
slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 500_000

_U = np.uint64


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the splitmix64 finisher)."""
    z = values + _U(0x9E3779B97F4A7C15)
    z = (z ^ (z >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> _U(27))) * _U(0x94D049BB133111EB)
    return z ^ (z >> _U(31))


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask that is true for bytes in any of the inclusive ranges."""
    mask = np.zeros(256, bool)
    for low, high in ranges:
        mask[low : high + 1] = True
    return mask


# Space, tab, new line, vertical tab, form feed and carriage return.
WHITE_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))

_FOLD = np.arange(256)
_FOLD[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64))
_FOLDED_VALUES = _BYTE_VALUES[_FOLD]
_BASE = 0x5851F42D4C957F2D
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the rolling-hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES)
        steps = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            steps.append(np.multiply.accumulate(factors))
        _powers = (steps[0], steps[1])
    return _powers


@dataclass
class Words:
    """Words of several texts: byte spans, and where each text's words begin."""

    data: np.ndarray  # all texts' bytes, joined
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # index of each text's first word, and the word count at the end

    def hashes(self, fold_case: bool = True) -> np.ndarray:
        """One 64-bit hash per word; ``fold_case`` treats A-Z as a-z."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        n = len(self.data)
        powers, inverse = _power_tables(n)
        values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[self.data]
        values *= powers[:n]
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
        return mix((total[self.ends] - total[self.starts]) * inverse[self.starts])


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold at most ``limit`` bytes together, or one text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    row = 0
    while row < len(sizes):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield row, stop
        row = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes, joined, and the offset of each text; null is empty."""
    filled = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = filled.buffers()
    n = len(filled)
    bounds = np.frombuffer(offsets, np.int64)[filled.offset : filled.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Maximal runs of bytes outside ``separators``; no word crosses two texts."""
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64))
    outside = separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= outside[:-1]
    after[:-1] |= outside[1:]
    starts = np.flatnonzero(before & ~outside)
    ends = np.flatnonzero(after & ~outside) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's ``width``-word shingles and each text's first index.

    A text with fewer words, but not none, has its whole word sequence as its
    one shingle.  Repeats are kept.
    """
    hashes, first = words.hashes(), words.first
    counts = np.diff(first)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.concatenate((np.zeros(1, np.int64), np.cumsum(made)))
    index = np.arange(offsets[-1]) + np.repeat(first[:-1] - offsets[:-1], made)
    length = np.repeat(np.minimum(counts, width), made)
    out = length.astype(np.uint64)
    padded = np.concatenate((hashes, np.zeros(width, np.uint64)))
    for k in range(width):
        out = np.where(length > k, mix(out + padded[index + k]), out)
    return out, offsets
