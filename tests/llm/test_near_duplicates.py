import re
from itertools import combinations

import pytest

from tidings.llm import near_duplicates
from tidings.operators.components import connected_components
from tidings.llm.near_duplicates import match_threshold, near_duplicate_groups


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1)))


def groups(texts, width, percent):
    """Component of every document by comparing all pairs."""
    sets = {d: shingles(t, width) for d, t in texts.items()}
    root = {d: d for d in texts}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a, b in combinations(sorted(d for d in texts if sets[d]), 2):
        x, y = sets[a], sets[b]
        if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
            both = len(x & y)
            if 100 * both >= percent * (len(x) + len(y) - both):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: (len(sets[d]), find(d), find(d) == d) for d in texts}


def found(frame):
    rows = frame.collect()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows}


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_groups_equal_a_comparison_of_all_pairs(documents, texts, width, percent):
    assert found(near_duplicate_groups(documents, width, percent)) == groups(texts, width, percent)


def test_large_group_whose_members_differ(spark):
    """A crowd of made-up copies with one or two edits each, in several families."""
    texts = {}
    for family in range(3):
        base = [f"w{family}x{k}" for k in range(100)]
        for copy in range(150):
            words = base.copy()
            words[copy % 50] = f"edit{copy}"
            words[50 + copy % 7 * 7] = f"variant{copy % 7}"
            texts[family + 3 * copy] = " ".join(words)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert found(near_duplicate_groups(frame)) == groups(texts, 5, 80)


@pytest.mark.parametrize("most_pairs", [near_duplicates.MOST_PAIRS, 1000])
def test_documents_built_from_common_blocks(spark, monkeypatch, most_pairs):
    """Made-up pages of 6 out of 10 common passages, with two or three copies of each choice."""
    monkeypatch.setattr(near_duplicates, "MOST_PAIRS", most_pairs)
    passages = [[f"p{p}w{k}" for k in range(40)] for p in range(10)]
    texts = {}
    for number, chosen in enumerate(combinations(passages, 6)):
        for copy in range(2 + number % 2):
            words = [word for passage in chosen for word in passage]
            words[(37 * number + 90 * copy) % 240] = f"edit{number}x{copy}"
            texts[number + 1000 * copy] = " ".join(words)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert found(near_duplicate_groups(frame)) == groups(texts, 5, 80)


def test_texts_are_found_without_a_shuffle_of_all(spark, documents, texts):
    wanted = [d for d in texts if d % 5 == 0]
    ids = spark.createDataFrame([(d,) for d in wanted], "doc_id long")
    some = near_duplicates.texts_of(ids, documents)
    found_texts = {r["doc_id"]: r["text"] for r in some.collect()}
    assert found_texts.items() <= texts.items()
    assert set(wanted) <= found_texts.keys() and len(found_texts) < len(texts) / 2
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(doc_id", plan)


def test_no_documents(no_documents):
    assert near_duplicate_groups(no_documents).collect() == []


def test_match_threshold_lets_similar_pairs_pass():
    assert match_threshold(100) == 64
    assert 20 < match_threshold(80) < match_threshold(85) < 50


def test_components_of_a_long_path(spark, scratch):
    edges = [(k, k + 1) for k in range(100)] + [(500, 501), (7, 7), (None, 3)]
    frame = spark.createDataFrame(edges, "a long, b long")
    rows = {r["node"]: r["component"] for r in connected_components(frame, scratch).collect()}
    assert rows == {**{k: 0 for k in range(101)}, 500: 500, 501: 500}
