import re
from hashlib import sha256

from tidings.llm import decontaminate


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(texts, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    out = {}
    for doc, text in texts.items():
        w, hit, names = words(text), set(), set()
        for n in lengths:
            for k in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[k : k + n])):
                    hit |= set(range(k, k + n))
                    names |= ids
        digest = sha256(",".join(sorted(names)).encode()).hexdigest()
        out[doc] = (len(w), len(hit), len(names), digest, bool(hit))
    return out


def found(frame):
    names = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    return {r["doc_id"]: tuple(r[n] for n in names) for r in frame.collect()}


def benchmark(spark, data_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").select("item_id", "text").collect()]
    return rows + [(900, None), (901, ""), (902, "One"), (903, "one TWO"), (904, "same words " * 6), (904, "same words " * 6)]


def test_hits_equal_a_window_lookup(spark, data_root, documents, texts, monkeypatch):
    items = benchmark(spark, data_root)
    frame = spark.createDataFrame(items, "item_id long, text string")
    right = expected(texts, items)
    assert found(decontaminate.contamination_report(documents, frame)) == right
    monkeypatch.setattr(decontaminate, "BLOCK_CHARACTERS", 3000)
    assert found(decontaminate.contamination_report(documents, frame)) == right


def test_spans_point_into_the_original_text(spark):
    docs = spark.createDataFrame([(1, "Ä, So -- it\n IS: é!"), (2, "so it was")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "so it is")], "item_id long, text string")
    rows = decontaminate.benchmark_hits(docs, items).orderBy("doc_id").collect()
    assert [rows[0]["text"][h["start"] : h["end"]] for h in rows[0]["hits"]] == ["So -- it\n IS"]
    assert rows[1]["hits"] == []


def test_empty_tables(spark, documents, no_documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contamination_report(no_documents, none).collect() == []
    assert decontaminate.contamination_report(documents, none).where("contaminated").count() == 0
