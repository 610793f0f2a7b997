"""Byte-level BPE encoding and decoding of whole documents.

Each pre-token is merged with a segment tree over the ranks of its adjacent
pairs: the root holds the leftmost pair of the lowest rank, and a merge updates
three leaves and their ancestors.  A pre-token of n bytes so costs n log n
steps, however long it is.  The trees of many pre-tokens are numpy rows that
take their merges side by side.  Token ids are kept as packed little-endian 32-bit
integers.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.models import held_model
from tidings.llm.words import text_slices

# The Unicode white space characters, as the split pattern means them.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Contractions, then letters, numbers and other signs, each with one space before.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
# How many pre-tokens are remembered before the ones not seen since are dropped.
REMEMBERED = 150_000
_NONE = 1 << 62


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class BytePairs:
    """A BPE vocabulary, with the packed ids of pre-tokens seen before."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        characters = byte_characters()
        self.tokens = {
            i: bytes(characters[c] for c in t) for t, i in ids.items() if t not in self.special
        } | {i: t.encode() for t, i in self.special.items()}
        single = {characters[t]: i for t, i in ids.items() if len(t) == 1}
        self.single = np.array([single[b] for b in range(256)])
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        self.ranks = np.argsort(pairs)
        self.pairs = pairs[self.ranks]
        self.merged = np.array([ids[a + b] for a, b in merges])
        self.find = regex.compile(SPLIT_PATTERN).findall
        names = sorted(self.special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def leaf(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """Rank times width plus place of each pair, so that the least is the
        leftmost pair of the lowest rank; pairs that don't merge have the most."""
        pair = left << 32 | right
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        merges = (self.pairs[found] == pair) & (left >= 0) & (right >= 0)
        return np.where(merges, self.ranks[found] * width + place, _NONE)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of pre-tokens of similar length, all merged side by side.

        Every pre-token has a row with its own segment tree; a step takes the
        root's pair in each row that still has one.
        """
        lengths = np.array([len(p) for p in pieces])
        width = 1 << max(1, int(lengths.max() - 1).bit_length())
        ids = np.full((len(pieces), width + 2), -1, np.int64)
        inside = np.arange(width + 2) < lengths[:, None]
        ids[inside] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 3), (len(pieces), 1))
        before = after - 2
        tree = np.full((len(pieces), 2 * width), _NONE)
        places = np.arange(width)
        tree[:, width:] = self.leaf(ids[:, :width], ids[:, 1 : width + 1], places, width)
        level = width // 2
        while level:
            tree[:, level : 2 * level] = tree[:, 2 * level : 4 * level].reshape(-1, level, 2).min(2)
            level //= 2
        rows = np.arange(len(pieces))
        while len(rows := rows[tree[rows, 1] != _NONE]):
            rank, left = np.divmod(tree[rows, 1], width)
            right, start = after[rows, left], before[rows, left]
            end = after[rows, right]
            ids[rows, left], ids[rows, right] = self.merged[rank], -1
            after[rows, left], before[rows, end] = end, left
            tree[rows, width + right % width] = _NONE
            tree[rows, width + left] = self.leaf(ids[rows, left], ids[rows, end], left, width)
            first = np.where(start < 0, left, start)
            pair = self.leaf(ids[rows, first], ids[rows, after[rows, first]], first, width)
            tree[rows, width + first] = pair
            for place in (first, left, right % width):
                node = (width + place) // 2
                while node[0]:
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
                    node = node // 2
        kept = ids >= 0
        packed = ids[kept].astype("<u4").tobytes()
        ends = 4 * np.cumsum(kept.sum(axis=1))
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def learn(self, pieces: set[str]) -> None:
        """Work out and remember the ids of new pre-tokens, in groups of similar length."""
        groups: dict[int, list[str]] = {}
        for piece in pieces:
            groups.setdefault(max(3, (4 * len(piece) // 3).bit_length()), []).append(piece)
        for size, group in groups.items():
            step = max(1, 2**15 >> size)
            for k in range(0, len(group), step):
                part = group[k : k + step]
                self.known.update(zip(part, self.merge([p.encode() for p in part])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        split = []
        for text in texts:
            if self.cut and self.cut.search(text):
                parts = self.cut.split(text)
                split.append([p for k, part in enumerate(parts) for p in ([part] if k % 2 else self.find(part))])
            else:
                split.append(self.find(text))
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        self.known |= {t: i.to_bytes(4, "little") for t, i in self.special.items()}
        new = set().union(*split).difference(self.known)
        again = {piece: self.older[piece] for piece in new if piece in self.older}
        self.known |= again
        self.learn(new.difference(again))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def decode(self, packed: bytes) -> str:
        ids = memoryview(packed).cast("I")
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer file (JSON with ``model.vocab`` and ``model.merges``)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _convert(frame: DataFrame, kept: list[str], source: str, vocabulary: str, **targets: str) -> DataFrame:
    """The ``kept`` columns and new ones, each made from the one before, starting with
    ``source``: encoding makes a ``binary`` column, decoding a ``string`` one.  One pass
    makes them all, so a task needs one Python worker and one copy of the vocabulary."""
    shared = frame.sparkSession.sparkContext.broadcast(vocabulary)
    frame = frame.select(*kept, F.col(source).alias("source"))
    kinds = list(targets.values())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held_model(BytePairs, shared.value)
        for batch in batches:
            for start, stop in text_slices(batch.column(len(kept))):
                part = batch.slice(start, stop - start)
                values, made = part.column(len(kept)).to_pylist(), []
                for kind in kinds:
                    if kind == "binary":
                        values = model.encode([v or "" for v in values])
                    else:
                        values = [model.decode(v or b"") for v in values]
                    made.append(pa.array(values, pa.binary() if kind == "binary" else pa.string()))
                columns = [*part.columns[:-1], *made]
                yield pa.RecordBatch.from_arrays(columns, [f"c{k}" for k in range(len(columns))])

    fields = [f.dataType.simpleString() for f in frame.schema.fields[:-1]] + kinds
    made = frame.mapInArrow(run, ", ".join(f"c{k} {t}" for k, t in enumerate(fields)))
    return made.toDF(*kept, *targets)


def encode_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, token_ids``: the packed ids of every whole text.

    Special tokens in a text become their ids.  A null or empty text has no
    ids.  ``vocabulary`` is what ``read_vocabulary`` returns; other columns are
    ignored, and repeated rows are encoded each.
    """
    return _convert(documents, ["doc_id"], "text", vocabulary, token_ids="binary")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``, the text that ``token_ids`` stand for; null ids give an
    empty text, and broken UTF-8 becomes replacement characters."""
    return _convert(encoded, ["doc_id", "token_ids"], "token_ids", vocabulary, decoded="string")


def encode_and_decode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, token_ids, decoded``: what the two functions above give one after the other."""
    return _convert(documents, ["doc_id"], "text", vocabulary, token_ids="binary", decoded="string")


def round_trip(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every document: a
    check that its ids, and the text read back from them, are as expected."""
    return encode_and_decode(documents, vocabulary).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
