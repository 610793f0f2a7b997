"""Turn raw documents into tokenized training documents.

Each stage takes ``(spark, docs, base_dir)`` and works on all that the stage
before kept, with its columns.  Null and empty texts go in the first stage; the
later ones would keep them.  Repeated rows are judged alike, except that of equal
texts one stays.  An empty table stays empty.

``run`` writes every stage's result to the shared folder and reads it back for the
next one, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import byte_pairs, decontaminate, jobs, language, near_duplicates, shared_lines
from tidings.session import new_run_dir
from tidings.sources.tables import read_table


def _without(spark: SparkSession, docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """``docs`` whose id isn't in ``rejected``.  The ids are written first, so
    that Spark knows their size and broadcasts them only if they are few."""
    path = new_run_dir(spark, name)
    rejected.select(F.col("doc_id").alias("rejected_id")).write.parquet(path)
    ids = spark.read.parquet(path)
    return docs.join(ids, docs["doc_id"].cast("long") == ids["rejected_id"], "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language stays undecided."""
    model = language.train_language_model(docs)
    found = language.identify_language(docs, model)
    return _without(spark, docs, found.where("score < 0.5"), "unknown-language")


def fresh_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Delete passages that an earlier document has, and documents left without text."""
    trimmed = shared_lines.without_shared_blocks(docs)
    changed = F.size("removed_lines") > 0
    if "n_chars" in docs.columns:
        size = F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))
        trimmed = trimmed.withColumn("n_chars", size)
    return trimmed.where(~changed | F.col("text").rlike(r"\S")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return _without(spark, docs, groups.where("not kept"), "near-copies")


def without_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    hits = decontaminate.benchmark_hits(docs, read_table(spark, base_dir, "benchmark"))
    return _without(spark, docs, hits.where("n_hit > 0"), "contaminated")


def tokenized(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``doc_id, token_ids, n_tokens, decoded_sha256`` of every document."""
    vocabulary = byte_pairs.read_vocabulary(jobs.tokenizer_file("byte_bpe_50k.json"))
    return byte_pairs.encode_and_decode(docs, vocabulary).select(
        "doc_id",
        "token_ids",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language", known_language),
    ("shared passages", fresh_passages),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("tokens", tokenized),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, base_dir, "documents")
    work = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/stage-{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
