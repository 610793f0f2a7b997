import pytest

import corpus_pipeline as pipeline
from tidings.llm import language


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


def ids(frame):
    return {r["doc_id"] for r in frame.collect()}


def test_language_stage_keeps_texts_of_a_language(spark, documents, texts, base):
    kept = pipeline.known_language(spark, documents, base)
    assert kept.columns == documents.columns
    found = language.identify_language(documents, language.train_language_model(documents)).collect()
    assert ids(kept) == {r["doc_id"] for r in found if r["score"] >= 0.5}
    assert not [doc for doc in ids(kept) if not any(map(str.isalpha, texts[doc] or ""))]
    assert len(ids(kept)) > 0.9 * len([t for t in texts.values() if t])


def test_passage_stage_keeps_first_holders(spark, documents, texts, base):
    kept = pipeline.fresh_passages(spark, documents, base)
    assert kept.columns == documents.columns
    after = {r["doc_id"]: r["text"] for r in kept.collect()}
    passage = texts[10_014]
    assert passage in after[10_012] and passage not in after[10_013]
    assert 10_014 not in after and 10_015 not in after
    assert after[10_000] is None and after[10_001] == ""


def test_copy_stage_keeps_one_of_each_group(spark, documents, texts, base):
    kept = pipeline.one_of_each_group(spark, documents, base)
    assert kept.columns == documents.columns
    assert ids(kept) & {10_008, 10_009, 10_010} == {10_008}
    assert {10_000, 10_001, 10_002} <= ids(kept)


def test_benchmark_stage_drops_what_repeats_an_item(spark, documents, base):
    item = next(r["text"] for r in spark.read.parquet(f"{base}/benchmark.parquet").collect() if len(r["text"].split()) > 10)
    leaked = documents.where("doc_id < 5 or doc_id >= 10000").unionByName(
        spark.createDataFrame([(-1, f"so: {item}!", None, None, None, None, None, None)], documents.schema)
    )
    kept = pipeline.without_benchmark(spark, leaked, base)
    assert kept.columns == documents.columns
    assert -1 not in ids(kept) and ids(leaked) - ids(kept) <= {-1, 0, 1, 2, 3, 4}


def test_token_stage_keeps_every_document(spark, documents, texts, base):
    rows = pipeline.tokenized(spark, documents, base).collect()
    assert {r["doc_id"] for r in rows} == texts.keys()
    assert all((r["n_tokens"] == 0) == (not texts[r["doc_id"]]) for r in rows)


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_stages_accept_an_empty_table(spark, no_documents, base, name, stage):
    assert stage(spark, no_documents, base).collect() == []
