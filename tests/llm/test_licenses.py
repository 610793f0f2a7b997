import re

from tidings.llm.licenses import NOTICES, license_notices


def found(frame):
    return {r["doc_id"]: r["licenses"] for r in license_notices(frame).collect()}


def test_notices_equal_a_text_search(documents, texts):
    def normal(text):
        return " " + " ".join(re.findall(r"[^\W_]+", (text or "").lower())) + " "

    right = {d: [n for n, t in sorted(NOTICES.items()) if normal(t) in normal(text)] for d, text in texts.items()}
    assert found(documents) == right
    assert any(right.values())


def test_notice_at_any_place_of_a_long_text(spark):
    """Made-up texts with every notice at places before, on and after window edges."""
    filler = [f"filler{k}" for k in range(130)]
    rows, right = [], {}
    for name, notice in NOTICES.items():
        for place in range(0, 130, 13):
            right[len(rows)] = name
            rows.append((len(rows), " ".join([*filler[:place], notice.upper(), *filler[place:]])))
    notices = found(spark.createDataFrame(rows, "doc_id long, text string"))
    assert all(name in notices[doc] for doc, name in right.items())


def test_no_documents(no_documents):
    assert license_notices(no_documents).collect() == []
