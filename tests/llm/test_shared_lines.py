from hypothesis import given, settings
from hypothesis import strategies as st

from tidings.llm.shared_lines import common_runs, patience_blocks, without_shared_blocks

LINES = st.lists(st.integers(0, 12), max_size=25)


@settings(max_examples=300, deadline=None)
@given(LINES, LINES)
def test_blocks_are_common_and_in_order(a, b):
    end_a = end_b = 0
    for at_a, at_b, length in patience_blocks(a, b):
        assert length > 0 and at_a >= end_a and at_b >= end_b
        assert a[at_a : at_a + length] == b[at_b : at_b + length]
        end_a, end_b = at_a + length, at_b + length


@settings(max_examples=300, deadline=None)
@given(LINES, LINES)
def test_common_runs_are_all_longest_ones(a, b):
    held = {tuple(a[i:j]) for i in range(len(a)) for j in range(i + 1, len(a) + 1)}
    runs = [(i, j) for i in range(len(b)) for j in range(i + 1, len(b) + 1) if tuple(b[i:j]) in held]
    longest = [(i, j - i) for i, j in runs if (i - 1, j) not in runs and (i, j + 1) not in runs]
    assert common_runs(a, b) == longest


def test_repeated_passage_leaves_later_documents(spark):
    passage = [f"made up line {k} " + "word " * 12 for k in range(4)]
    texts = {
        1: "\n".join([*passage, "between", *passage]),
        2: "\n".join(["start", *passage, "end"]),
        3: "\n".join([*passage, "one", *passage, "two", *passage]),
    }
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r["doc_id"]: r["text"] for r in without_shared_blocks(frame).collect()}
    assert rows == {1: texts[1], 2: "start\nend", 3: "one\ntwo"}


def test_shared_passage_leaves_the_later_document(spark):
    passage = [f"made up line {k} " + "word " * 12 for k in range(4)]
    texts = {
        3: "\n".join(["first start", *passage, "first end"]),
        5: "\n".join(["second start", *passage, "second end"]),
        9: "\n".join(passage),
        11: "\n".join(["short", "first end", "other"]),
        12: None,
        13: "",
        14: "\n".join([*passage[:1] * 3, "repeats inside stay only after the first holder"]),
    }
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in without_shared_blocks(frame).collect()}
    assert rows[3] == (texts[3], [])
    assert rows[5] == ("second start\nsecond end", [1, 2, 3, 4])
    assert rows[9] == ("", [0, 1, 2, 3])
    assert rows[11] == (texts[11], []) and rows[12] == (None, []) and rows[13] == ("", [])
    assert rows[14] == (texts[14], [])


def test_only_marked_lines_go_and_other_columns_stay(documents, texts):
    frame = without_shared_blocks(documents)
    assert frame.columns == [*documents.columns, "removed_lines"]
    rows = frame.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    earlier: set[str] = set()
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        lines = (texts[row["doc_id"]] or "").split("\n")
        gone = set(row["removed_lines"])
        assert {lines[k] for k in gone} <= earlier
        if gone:
            assert row["text"] == "\n".join(x for k, x in enumerate(lines) if k not in gone)
        else:
            assert row["text"] == texts[row["doc_id"]]
        earlier |= set(lines)


def test_no_documents(no_documents):
    assert without_shared_blocks(no_documents).collect() == []
