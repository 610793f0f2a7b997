from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidings.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in manifest.FIELDS))


def tree(nodes):
    """The root over ``nodes`` and, for each of them, the hashes beside its way up."""
    ways = [[] for _ in nodes]
    owners = [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        for k in range(0, len(nodes) - 1, 2):
            for a, b in ((k, k + 1), (k + 1, k)):
                for owner in owners[a]:
                    ways[owner].append(nodes[b])
        owners = [sum(owners[k : k + 2], []) for k in range(0, len(nodes), 2)]
        nodes = [digest(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], ways


def expected(rows):
    languages = {}
    for row in sorted(rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"], leaf(r))):
        languages.setdefault(row["lang"], []).append(row)
    names = sorted(languages, key=lambda n: (n is not None, (n or "").encode()))
    trees = [tree([leaf(r) for r in languages[n]]) for n in names]
    root, above = tree([t[0] for t in trees])
    return sorted(
        (str(row["doc_id"]), leaf(row), subroot, root, digest(*way, *beside))
        for name, (subroot, ways), beside in zip(names, trees, above)
        for row, way in zip(languages[name], ways)
    )


def found(frame):
    columns = ("doc_id", "leaf", "subroot", "root", "proof_sha256")
    return sorted(tuple(str(r[c]) for c in columns) for r in frame.collect())


@pytest.mark.parametrize("steps", [2, 10])
def test_places_and_proofs_equal_a_plain_tree(spark, documents, steps):
    """Small superblocks give trees of many levels of them."""
    some = documents.where("doc_id % 7 = 0 or lang is null or lang = 'de'" if steps < 10 else "true")
    extra = spark.createDataFrame([(None, None, "zz", None, None), (3, "é", "", "s", 1), (3, "é", "", "s", 1)],
                                  "doc_id long, text string, lang string, source string, n_chars long")
    rows = some.select(*manifest.FIELDS).unionByName(extra)
    result = manifest.manifest(rows, steps=steps)
    assert found(result) == expected(rows.collect())
    assert result.where("not verified or folded_root != root").count() == 0


def test_only_changed_copies_fail(documents):
    received = {"n_chars": F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    result = manifest.manifest(documents, received).join(documents.select("doc_id", "n_chars"), "doc_id")
    for row in result.collect():
        changed = row["doc_id"] % 3 == 0 and row["n_chars"] is not None
        assert row["verified"] == (not changed) == (row["folded_root"] == row["root"])


def test_an_empty_table_has_no_leaves(no_documents):
    assert manifest.manifest(no_documents).collect() == []
