import os
from hashlib import sha256

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidings.llm import byte_pairs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
VOCABULARY = byte_pairs.read_vocabulary(PATH)
TOKENIZER = Tokenizer.from_file(PATH)
MODEL = byte_pairs.BytePairs(VOCABULARY)


def test_documents_equal_the_tokenizer(documents, texts):
    rows = {r["doc_id"]: r for r in byte_pairs.round_trip(documents, VOCABULARY).collect()}
    assert rows.keys() == texts.keys()
    for doc, text in texts.items():
        ids = TOKENIZER.encode(text or "", add_special_tokens=False).ids
        decoded = TOKENIZER.decode(ids, skip_special_tokens=False)
        assert rows[doc]["n_tokens"] == len(ids)
        assert rows[doc]["ids_sha256"] == sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[doc]["decoded_sha256"] == sha256(decoded.encode()).hexdigest()


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs", "Cn"]) | st.sampled_from(" \n\t'sa<|endoftext|>"), max_size=60))
def test_any_text_equals_the_tokenizer(text):
    packed = MODEL.encode([text])[0]
    ids = TOKENIZER.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packed, "<u4").tolist() == ids
    assert MODEL.decode(packed) == text


def test_common_words_outlast_rare_ones_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 300)
    model, learned = byte_pairs.BytePairs(VOCABULARY), []
    learn = model.learn
    monkeypatch.setattr(model, "learn", lambda pieces: (learned.extend(pieces), learn(pieces)))
    for k in range(20):
        # Made-up words: one in every text, a hundred in this one only.
        text = " ".join(["common", *(f"x{'abcdefghijklmnopqrst'[k]}{chr(0x4E00 + n)}" for n in range(100))])
        assert np.frombuffer(model.encode([text])[0], "<u4").tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids
        assert len(model.known) + len(model.older) <= 2 * (300 + 102 + len(model.special))
    assert learned.count("common") == 1 and len(learned) == 2001


def test_ids_that_break_characters(spark):
    packed = np.array([i for i in range(94, 256)], "<u4").tobytes()
    assert MODEL.decode(packed) == TOKENIZER.decode(list(range(94, 256)), skip_special_tokens=False)


def test_no_documents(no_documents):
    assert byte_pairs.round_trip(no_documents, VOCABULARY).collect() == []
