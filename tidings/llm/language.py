"""Language identification that scores known words first.

A word of the training texts scores by its log frequency in each language.  An
unseen word falls back to its character 4-grams, and where none of them is
known to 3-grams, 2-grams and single characters.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.models import release_model

SAMPLE_DOCUMENTS = 1000
LONGEST_GRAM = 4
REMEMBERED = 400_000

_words = regex.compile(r"\p{L}[\p{L}\p{M}]*").findall


def grams(word: str, length: int) -> list[str]:
    """Character n-grams of a word with its edges marked."""
    edged = f" {word} " if length > 1 else word
    return [edged[k : k + length] for k in range(len(edged) - length + 1)]


@dataclass
class LanguageModel:
    """``tables[0]`` has words, ``tables[n]`` n-grams: their rows in ``scores[n]``."""

    languages: list[str]
    tables: list[dict[str, int]]
    scores: list[np.ndarray]


def train_language_model(
    labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS, least: int = 2
) -> LanguageModel:
    """Fit a model to ``labelled (doc_id, text, lang)``; rows with a null text or
    language are ignored.

    Takes about ``sample`` documents of each language, chosen by a hash of
    their id, so the model's size doesn't grow with the corpus.  Words and
    n-grams seen fewer than ``least`` times are left out.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().toLocalIterator()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], [{} for _ in range(LONGEST_GRAM + 1)], [])
    share = reduce(
        lambda rest, lang: F.when(F.col("lang") == lang, F.lit(sample / sizes[lang])).otherwise(rest),
        languages,
        F.lit(0.0),
    )
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                for word, n in Counter(_words(text.as_py().lower())).items():
                    seen[lang.as_py(), 0, word] += n
                    for length in range(1, LONGEST_GRAM + 1):
                        for gram in grams(word, length):
                            seen[lang.as_py(), length, gram] += n
            rows = [(*key, n) for key, n in seen.items()]
            columns = list(zip(*rows, strict=True)) if rows else [[], [], [], []]
            types = (pa.string(), pa.int32(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                ["lang", "length", "gram", "n"],
            )

    counts = (
        labelled.where(place < share)
        .select("text", "lang")
        .mapInArrow(count, "lang string, length int, gram string, n long")
        .groupBy("lang", "length", "gram")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= least)
        .toPandas()
    )
    tables, scores = [], []
    for length in range(LONGEST_GRAM + 1):
        part = counts[counts["length"] == length]
        names = {g: k for k, g in enumerate(sorted(part["gram"].unique()))}
        table = np.full((len(names), len(languages)), 0.5)
        rows, columns = part["gram"].map(names), part["lang"].map(languages.index)
        if len(part):
            table[rows.to_numpy(int), columns.to_numpy(int)] += part["n"].to_numpy()
            table = np.log(table / table.sum(axis=0))
        tables.append(names)
        scores.append(table)
    return LanguageModel(languages, tables, scores)


class WordRows(dict):
    """Maps a word to its row of language scores, working out unseen words once."""

    def __init__(self, model: LanguageModel):
        super().__init__(model.tables[0])
        self.model, self.known = model, len(model.tables[0])
        self.rows = np.vstack((model.scores[0], np.zeros((REMEMBERED, len(model.languages)))))
        self.used = self.known

    def __missing__(self, word: str) -> int:
        row = self.used
        self.rows[row] = 0
        for length in range(LONGEST_GRAM, 0, -1):
            table = self.model.tables[length]
            found = [table[g] for g in grams(word, length) if g in table]
            if found:
                self.rows[row] = self.model.scores[length][found].mean(axis=0)
                break
        self[word] = row
        self.used += 1
        return row

    def score(self, text: str) -> np.ndarray:
        """The text's log likelihood in each language, added up in pieces that
        fit the remembered rows."""
        words = _words(text.lower())
        total = np.zeros(len(self.model.languages))
        for start in range(0, len(words), 100_000):
            part = words[start : start + 100_000]
            if self.used + len(part) > len(self.rows):
                self.clear()
                self.update(self.model.tables[0])
                self.used = self.known
            rows = np.fromiter(map(self.__getitem__, part), np.int64, len(part))
            total += self.rows[rows].sum(axis=0)
        return total


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document, from its text alone.

    ``score`` is the posterior probability of the predicted language among the
    model's.  A null text, one without a letter, or a model without languages
    gives ``und`` with score 0; of equal languages the first by name wins.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_model()  # A kept model of another job and the rows below don't both fit.
        rows = WordRows(shared.value) if shared.value.languages else None
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1):
                text = text.as_py()
                if rows is None or not text or not _words(text, endpos=4096) and not _words(text):
                    names.append("und")
                    scores.append(0.0)
                    continue
                total = rows.score(text)
                chances = np.exp(total - total.max())
                best = int(chances.argmax())
                names.append(rows.model.languages[best])
                scores.append(float(chances[best] / chances.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double"
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def corpus_languages(documents: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of every document, with a model
    fitted to the documents' own labels outside the held-out fifth."""
    model = train_language_model(documents.where(~held_out()))
    folds = documents.select(F.col("doc_id").cast("long"), "text")
    return identify_language(folds, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
