import os

from hypothesis import given, settings
from hypothesis import strategies as st

from tidings.llm.unigram_counts import UnigramCounter, piece_scores, token_counts

# No two splits of a short word have the same sum.
SCORES = {"a": -2.011, "b": -3.0207, "ab": -4.0403, "abc": -5.50801, "▁": -1.01603, "▁a": -2.53207, "ca": -4.56411, "▁ab": -3.281}


def best(word, scores, unknown):
    """Score and count of the best split, by trying every first piece."""
    if not word:
        return 0.0, 0
    size = len(word[0].encode())
    rest = best(word[1:], scores, unknown)
    options = [(rest[0] + size * unknown, rest[1] + size)]
    for end in range(1, len(word) + 1):
        if word[:end] in scores:
            rest = best(word[end:], scores, unknown)
            options.append((rest[0] + scores[word[:end]], rest[1] + 1))
    return max(options, key=lambda o: o[0])


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text("abcé", min_size=1, max_size=7), max_size=6))
def test_counts_follow_the_most_probable_split(words):
    counter = UnigramCounter(SCORES)
    counter.count([" ".join(words)])
    for word in words:
        assert counter["▁" + word] == best("▁" + word, SCORES, counter.unknown)[1]


def test_documents(documents, texts):
    scores = piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = {r["doc_id"]: r["n_tokens"] for r in token_counts(documents, scores).collect()}
    assert rows.keys() == texts.keys()
    fresh = UnigramCounter(scores)
    for doc, text in texts.items():
        assert rows[doc] == fresh.count([text])[0]
        assert rows[doc] >= len((text or "").split())


def test_no_documents(no_documents):
    assert token_counts(no_documents, SCORES).collect() == []
