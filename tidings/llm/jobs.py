"""Jobs over a folder of corpus tables: each takes ``(spark, base_dir)``, works
on every row of its table and returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import (
    byte_pairs,
    decontaminate,
    divergence,
    language,
    licenses,
    near_duplicates,
    repeated_windows,
    shared_lines,
    unigram_counts,
)
from tidings.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 3-word shingles."""
    documents = read_table(spark, base_dir, "documents")
    return near_duplicates.near_duplicate_groups(documents, width=3, percent=85)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language, predicted from its text."""
    return language.corpus_languages(read_table(spark, base_dir, "documents"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that repeat ten or more consecutive words of a benchmark item."""
    return decontaminate.contamination_report(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")
    )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's BPE ids and of the text decoded from them."""
    vocabulary = byte_pairs.read_vocabulary(tokenizer_file("byte_bpe_50k.json"))
    return byte_pairs.round_trip(read_table(spark, base_dir, "documents"), vocabulary)


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many tokens every document has under a unigram vocabulary."""
    scores = unigram_counts.piece_scores(tokenizer_file("piece_bpe_32k.model"))
    return unigram_counts.token_counts(read_table(spark, base_dir, "documents"), scores)


def shared_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return shared_lines.without_shared_blocks(read_table(spark, base_dir, "documents"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document judged by its repeats and its distance from its language."""
    return divergence.quality_verdicts(read_table(spark, base_dir, "documents"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence notices in every document."""
    return licenses.license_notices(read_table(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document lie in 50-word windows that an earlier one
    has too, and a digest of the words that are left."""
    kept = repeated_windows.without_repeated_windows(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
