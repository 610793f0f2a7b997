from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from tidings.llm.chat import conversation_digests, escape, format_conversations, read_back, render, unescape

# Made-up chat texts, with control strings of templates inside.
PIECES = st.lists(st.sampled_from(["<|im_start|>", "<|im_end|>", "</s>", "<s>", "[INST]", "[/INST]", "\\", "<", "[", "\n", "ok", "é"]), max_size=8).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant"]), PIECES), PIECES), max_size=5))
def test_turns_read_back(turns):
    formatted, loss = render(turns)
    assert read_back(formatted) == turns
    assert [unescape(formatted[s["start"] : s["end"]]) for s in loss] == [t for r, t in turns if r == "assistant"]
    for _, text in turns:
        assert not any(mark in escape(text) for mark in ("<|im_start|>", "<|im_end|>", "</s>", "[/INST]"))


EVENTS = "conv_id long, seq long, message long, role string, kind string, text string"


def test_events_fold_into_final_messages(spark):
    # A made-up log, out of order, with one repeated event.
    events = [
        (1, 6, 2, "assistant", "delta", "lo"), (1, 5, 2, "assistant", "delta", "hel"),
        (1, 4, 2, "assistant", "regenerate", None), (1, 3, 2, "assistant", "delta", "draft"),
        (1, 1, 1, "user", "delta", "hy"), (1, 2, 1, "user", "edit", "hi"), (1, 6, 2, "assistant", "delta", "lo"),
        (1, 7, 2, "assistant", "viewed", "x"), (2, 1, 1, None, "delta", None), (None, 1, 1, "user", "delta", "lost"),
    ]
    formatted = format_conversations(spark.createDataFrame(events, EVENTS))
    rows = {r["conv_id"]: r for r in formatted.collect()}
    assert read_back(rows[1]["formatted"]) == [("user", "hi"), ("assistant", "hello")]
    assert read_back(rows[2]["formatted"]) == [("", "")]
    digest = {r["conv_id"]: r for r in conversation_digests(formatted).collect()}[1]
    assert digest["turns_sha256"] == sha256(b"user\nhi\nassistant\nhello\n").hexdigest()
    assert (digest["n_turns"], digest["loss_chars"]) == (2, 5)
    assert digest["loss_sha256"] == sha256(b"hello").hexdigest()


def test_no_events(spark):
    assert conversation_digests(format_conversations(spark.createDataFrame([], EVENTS))).collect() == []
