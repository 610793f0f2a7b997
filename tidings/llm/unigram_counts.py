"""Token counts under a unigram vocabulary.

Distinct pre-tokens are walked in sorted order, which is a depth-first walk of
their trie: the best scores up to each character are kept on a stack, and a
pre-token continues from the prefix it shares with the one before.  Each trie
node is so scored once, and each pre-token's count is stored at its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log
from os.path import commonprefix

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.models import held_model
from tidings.llm.words import text_slices

WORD_START = "▁"
REMEMBERED = 400_000


def piece_scores(path: str) -> dict[str, float]:
    """Log probabilities of a vocabulary file's pieces.

    The file lists pieces from frequent to rare, so the k-th piece gets a
    probability in proportion to 1 / k (Zipf's law).  Control, unknown and byte
    pieces are left out.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(k)
        for k in range(model.get_piece_size())
        if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))
    ]
    total = sum(1 / k for k in range(1, len(pieces) + 1))
    return {piece: -log(k * total) for k, piece in enumerate(pieces, 1)}


class UnigramCounter(dict):
    """Token counts of the pre-tokens seen, by the most probable split of each.

    A character that no piece covers counts as one token per UTF-8 byte, each
    less probable than any piece.
    """

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10

    def learn(self, words: set[str]) -> None:
        get, longest = self.scores.get, self.longest
        best, counts, last = [0.0], [0], ""
        for word in sorted(words):
            shared = len(commonprefix((last, word)))
            del best[shared + 1 :], counts[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode())
                top, count = best[end - 1] + size * self.unknown, counts[end - 1] + size
                for start in range(max(0, end - longest), end):
                    score = get(word[start:end])
                    if score is not None and best[start] + score > top:
                        top, count = best[start] + score, counts[start] + 1
                best.append(top)
                counts.append(count)
            self[word] = counts[-1]
            last = word

    def count(self, texts: list[str | None]) -> list[int]:
        split = [[WORD_START + word for word in (text or "").split()] for text in texts]
        if len(self) > REMEMBERED:
            self.clear()
        self.learn(set().union(*split).difference(self))
        return [sum(map(self.__getitem__, words)) for words in split]


def _counter(scores: tuple[tuple[str, float], ...]) -> UnigramCounter:
    return UnigramCounter(dict(scores))


def token_counts(documents: DataFrame, scores: dict[str, float]) -> DataFrame:
    """``doc_id, n_tokens`` of every whole text; null texts and texts of white
    space have 0 tokens.  Words are split at white space, and each starts with
    the vocabulary's word mark."""
    shared = documents.sparkSession.sparkContext.broadcast(tuple(scores.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = held_model(_counter, shared.value)
        for batch in batches:
            counts: list[int] = []
            for start, stop in text_slices(batch.column(1)):
                counts += counter.count(batch.column(1).slice(start, stop - start).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"]
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long"
    )
