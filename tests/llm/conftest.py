import random

import pyarrow.parquet as pq
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rows string, size string, word string"


def odd_texts() -> list[str | None]:
    """Made-up texts: null, empty, white space only, very short, very long,
    repeated, with supplementary characters, control strings and odd spaces."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
    base = [rng.choice(vocabulary) for _ in range(120)]
    near = base.copy()
    near[60] = "CHANGED"
    passage = "\n".join(" ".join(rng.choices(vocabulary, k=20)) for _ in range(4))
    return [
        None, "", " \t\n\r\x0b\f", "one", "One two", "one two", "ONE two three", "\U0001f600 \U0001f600 x é",
        " ".join(base), " ".join(base).upper(), " ".join(near), " ".join(reversed(base)),
        f"intro line\n{passage}\nending of the first", f"another start\n\n{passage}\nother end", passage, passage,
        " ".join(rng.choices(vocabulary, k=60_000)), "x" * 40_000, "same words " * 300, "a\n\na\na\nb\n b",
        "###$$$ |<> 12 %%%", "<|endoftext|> then <|endoftext|><|endoftext|>  tail ", "it's  we'll they're\x85 1234 ½ \x1c\x1d x",
    ]


@pytest.fixture(scope="session")
def documents(spark, data_root):
    """Stored documents and the odd ones, with columns whose names operators may use themselves."""
    stored = pq.read_table(f"{data_root}/sf0.001/documents.parquet").to_pylist()
    rows = [tuple(r[c] for c in ("doc_id", "text", "lang", "source", "n_chars")) for r in stored]
    languages = [None, "en", "de"]
    rows += [(10_000 + k, t, languages[k % 3], None, None) for k, t in enumerate(odd_texts())]
    rows = [(*r, "rows", None, "word") for r in rows]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="session")
def texts(documents):
    return {r["doc_id"]: r["text"] for r in documents.collect()}


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
