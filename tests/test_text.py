import pytest
from pyspark.sql import functions as F

from tidings.functions.text import normalize_title, strip_ws, tokenize_title

TOKEN_CASES = [
    ("Sparare ratar USA-fonder – väljer svenskt", ["sparare", "ratar", "usa-fonder", "väljer", "svenskt"]),
    ("Räntan: 2,5 %!", ["räntan", "25"]),
    ("2020–2024", ["20202024"]),
    ("A - B", ["a", "-", "b"]),
    ("it's a_b", ["its", "a_b"]),
    ("krig i\tEuropa", ["krig", "i", "europa"]),
    ("riks­dag", ["riksdag"]),
    ("m² ½", ["m²", "½"]),
    ("år", ["ar"]),
    ("Ja, ja, JA", ["ja", "ja", "ja"]),
    ("İstanbul", ["istanbul"]),
    ("ΟΔΟΣ", ["οδος"]),
    ("?!", []),
    ("", []),
    (None, []),
    (" line sep\x1cx\x85y", ["line", "sep", "x", "y"]),
    ("emoji 🙂 ok", ["emoji", "ok"]),
]


@pytest.fixture(scope="module")
def tokens(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TOKEN_CASES)], "i int, t string")
    rows = df.select("i", tokenize_title("t").alias("tok")).collect()
    return {r.i: r.tok for r in rows}


@pytest.mark.parametrize("idx", range(len(TOKEN_CASES)))
def test_tokenize(tokens, idx):
    assert tokens[idx] == TOKEN_CASES[idx][1]


def test_tokenize_matches_python_rule(spark):
    # The same rule written with Python's Unicode-aware classes, over the
    # Latin, Greek, Cyrillic, punctuation and symbol blocks (characters whose
    # categories are the same in the JVM's and Python's Unicode tables).
    import re

    blocks = [(0x20, 0x530), (0x1E00, 0x2000), (0x2000, 0x2C00)]
    chars = "".join(chr(c) for lo, hi in blocks for c in range(lo, hi))
    titles = [chars[i : i + 40] for i in range(0, len(chars), 40)]

    def rule(t):
        t = t.strip().lower()
        t = re.sub(r"[^\w\s-]", "", t)
        return t.split()

    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "i int, t string")
    got = {r.i: r.tok for r in df.select("i", tokenize_title("t").alias("tok")).collect()}
    mismatched = [i for i, t in enumerate(titles) if got[i] != rule(t)]
    assert mismatched == [], [titles[i] for i in mismatched[:3]]


def test_normalize_examples(spark):
    df = spark.createDataFrame([(" Räntan: 2,5 %!",), ("İstanbul",), ("  a  b  ",), (None,)], "t string")
    out = [r.n for r in df.select(normalize_title("t").alias("n")).collect()]
    assert out == ["räntan 25 ", "istanbul", "a  b", None]


def test_strip_removes_unicode_white_space(spark):
    df = spark.createDataFrame([(" \n x  ",)], "t string")
    assert df.select(strip_ws("t")).first()[0] == "x"


def test_no_token_has_space_or_upper_case(spark, data_root):
    from tidings.plans.store import tokenize_titles

    toks = tokenize_titles(spark, f"{data_root}/sf0.01").select(F.explode("tokens").alias("w"))
    bad = toks.where(F.col("w").rlike(r"[\s\p{Z}]") | (F.lower("w") != F.col("w")) | (F.length("w") == 0))
    assert bad.count() == 0
