"""Headline jobs against plain comparisons of everything with everything, over the odd tables."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidings.operators.phrases import frequent_phrases
from tidings.operators.search import best_titles, candidates
from tidings.operators.variants import one_character_apart
from tidings.plans.feed import decode_feed, insert_new_articles, quarantine_invalid_messages


def tokens(title):
    return re.sub(r"[^\w\s-]", "", (title or "").strip().lower()).split()


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def articles(spark, base):
    stored = spark.read.parquet(f"{base}/stored_articles.parquet")
    rows = stored.unionByName(insert_new_articles(spark, base)).collect()
    return {r.article_id: (r.website_id, frozenset(tokens(r.article_title))) for r in rows}


def stories(sets):
    """The smallest id that links lead to, for every set; half of all words make a link."""
    places = {w: k for k, w in enumerate({w for words in sets.values() for w in words})}
    masks = [(key, sum(1 << places[w] for w in words)) for key, words in sorted(sets.items())]
    parent = {key: key for key in sets}

    def root(key):
        while parent[key] != key:
            key = parent[key]
        return key

    for k, (a, words) in enumerate(masks):
        for b, other in masks[:k]:
            if words and 2 * (words & other).bit_count() >= (words | other).bit_count():
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {key: root(key) for key in sets}


def ranked(search, titles, k=10):
    held = Counter(w for words in titles.values() for w in words)
    weight = {w: math.floor(1000 * math.log(len(titles) / n) + 0.5) for w, n in held.items()}
    found = [(-sum(weight[w] for w in search & words), len(words), key) for key, words in titles.items() if search & words]
    return [(rank + 1, key, -score) for rank, (score, _, key) in enumerate(sorted(found)[:k])]


def test_search_with_common_words_only(spark):
    titles = {k: frozenset(w for b, w in enumerate("abcde") if (k * 7 + b) % (b + 2)) for k in range(60)}
    searches = {"a b": {"a", "b"}, "e": {"e"}, "a c e": {"a", "c", "e"}, "x": {"x"}}
    got = best_titles(
        spark.createDataFrame([(s, sorted(w)) for s, w in searches.items()], "search string, words array<string>"),
        spark.createDataFrame([(k, sorted(w)) for k, w in titles.items()], "id int, words array<string>"),
        k=4,
    )
    assert sorted(map(tuple, got.collect())) == sorted((s, *row) for s, w in searches.items() for row in ranked(w, titles, 4))


def test_popular_pairs_bring_few_titles(spark):
    """All of 3,000 made-up titles have both words of each search."""
    placed = spark.range(3000).select(F.col("id").alias("place"), F.expr("array('a', 'b', 'c') as words"))
    weights = F.expr("transform(array('a', 'b'), w -> struct(w as word, 0L as weight, 3000L as holders)) as weights")
    found = candidates(spark.range(20).select(F.col("id").alias("search"), weights), placed, 10)
    assert sorted(map(tuple, found.collect())) == [(s, place) for s in range(20) for place in range(10)]


def test_long_searches(spark):
    """Searches of up to seven words, so that titles share any number of them."""
    titles = {k: frozenset(w for b, w in enumerate("abcdefgh") if (k * 37 + 11) >> b & 1) for k in range(200)}
    searches = {"".join(w): set(w) for w in ("abcde", "bdfh", "abcdefg", "gh", "cdh")}
    got = best_titles(
        spark.createDataFrame([(s, sorted(w)) for s, w in searches.items()], "search string, words array<string>"),
        spark.createDataFrame([(k, sorted(w)) for k, w in titles.items()], "id int, words array<string>"),
        k=5,
    )
    assert sorted(map(tuple, got.collect())) == sorted((s, *row) for s, w in searches.items() for row in ranked(w, titles, 5))


def shared_phrases(titles, least):
    holders = defaultdict(set)
    for day, article, site, words in titles:
        for a in range(len(words)):
            for b in range(a + 2, len(words) + 1):
                holders[day, " ".join(words[a:b]), b - a].add((article, site))
    counts = {key: (len({a for a, _ in h}), len({s for _, s in h} - {None})) for key, h in holders.items()}
    return sorted((*key, *n) for key, n in counts.items() if n[0] >= least)


def test_long_shared_phrases(spark, scratch):
    """Made-up titles that share 11 and 23 words, some of them repeated."""
    shared = [f"w{k % 9}" for k in range(23)]
    titles = [("d", f"a{k}", None if k == 1 else "s", ["x"] * k + shared[: 23 if k < 3 else 11] + ["end"]) for k in range(5)]
    frame = spark.createDataFrame(titles, "day string, article_id string, website_id string, tokens array<string>")
    got = frequent_phrases(frame, 3, scratch).select("day", "phrase", "words", "articles", "sites").collect()
    assert sorted(map(tuple, got)) == shared_phrases(titles, 3)


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(a == b[:k] + b[k + 1 :] for k in range(len(b)))


def test_variants_by_code_point(spark):
    words = ["", "a", "b", "aa", "ab", "ba", "aab", "\U0001f600", "a\U0001f600", "é", "é"]
    got = one_character_apart(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    right = {tuple(sorted((a, b), key=str.encode)) for a in words for b in words if one_edit(a, b)}
    assert len(got) == len(right) and {tuple(r) for r in got} == right
