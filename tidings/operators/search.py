"""Ranked search over titles with an inverted index.

The words of a search that a title also has add their weights to its score.  Popular
words bring in most titles, and almost all for nothing: of the titles that share just
one word with a search, or just one pair, only the ``k`` best can be among its ``k``
best.  So the lists of words and of pairs are cut there.  Titles that share three words
or more are looked up under their pairs, of which few titles have the same.  The result
is exact.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.session import new_run_dir


def word_weights(titles: DataFrame) -> DataFrame:
    """``word, holders, weight``: the rarer a word, the more it weighs."""
    total = titles.count()
    holders = titles.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("holders"))
    return holders.withColumn("weight", F.round(1000 * F.log(total / F.col("holders"))).cast("long"))


def _pairs(words: str) -> Column:
    """Every two of the sorted ``words``, as structs of ``a`` and ``b``."""
    return F.flatten(
        F.transform(
            words,
            lambda a, k: F.transform(
                F.slice(words, k + 2, F.size(words)), lambda b: F.struct(a.alias("a"), b.alias("b"))
            ),
        )
    )


def _first(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` rows of each group that come first by ``place``."""
    number = F.row_number().over(Window.partitionBy(*keys).orderBy("place"))
    return rows.withColumn("number", number).where(F.col("number") <= k).drop("number")


def _saver(spark: SparkSession) -> Callable[[DataFrame, str], DataFrame]:
    """Writes frames to a new folder.  Spark then knows their size, and broadcasts them only if they are small."""
    work = new_run_dir(spark, "search")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    return saved


def candidates(wanted: DataFrame, placed: DataFrame, k: int) -> DataFrame:
    """``search, place`` of all titles that can be among a search's ``k`` best.

    ``wanted`` has ``search`` and ``weights``, sorted structs of ``word, weight,
    holders``; ``placed`` has sorted ``words`` and ``place``, which orders titles with equal scores.
    """
    saved = _saver(placed.sparkSession)
    words = wanted.select("search", F.explode("weights.word").alias("word"))
    # The two rarest of three shared words are never the search's most common one.
    common = F.array_max(F.transform("weights", lambda w: F.struct(w["holders"], w["word"])))["word"]
    pairs = wanted.select("search", F.col("weights.word").alias("names"), common.alias("common"))
    pairs = pairs.select("search", "names", "common", F.inline(_pairs("names")))
    deeper = (F.size("names") > 2) & (F.col("a") != F.col("common")) & (F.col("b") != F.col("common"))
    pairs = pairs.select("search", "a", "b", F.when(deeper, F.col("names")).alias("names"))

    listed = saved(pairs.groupBy("a", "b").agg(F.count("names").alias("deeper")), "pairs")
    holders = placed.select("place", "words", F.inline(_pairs("words"))).join(listed, ["a", "b"])
    title = F.when(F.col("deeper") > 0, F.col("words")).alias("words")
    holders = saved(holders.select("a", "b", "place", title), "holders")

    of_one = _first(placed.select("place", F.explode("words").alias("word")), ["word"], k).join(words, "word")
    of_two = _first(holders.select("a", "b", "place"), ["a", "b"], k).join(pairs, ["a", "b"])
    of_more = holders.where("words is not null").join(pairs.where("names is not null"), ["a", "b"])
    of_more = of_more.where(F.size(F.array_intersect("words", "names")) > 2)
    found = [rows.select("search", "place") for rows in (of_one, of_two, of_more)]
    return reduce(DataFrame.unionByName, found).distinct()


def best_titles(searches: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """``search, rank, id, score``: the ``k`` best titles for each search.

    ``searches`` has ``search`` and ``titles`` has ``id``, both with ``words``, an array
    of distinct words.  Equal scores go by fewer title words, then by ``id``.  Titles
    that share no word with a search don't match it.
    """
    saved = _saver(titles.sparkSession)
    titles = saved(titles.select("id", F.array_sort("words").alias("words")), "titles")
    ordered = titles.distinct().orderBy(F.size("words"), "id")
    placed = saved(ordered.withColumn("place", F.monotonically_increasing_id()), "placed")

    weighed = searches.select("search", F.explode("words").alias("word")).join(word_weights(titles), "word")
    weights = F.sort_array(F.collect_list(F.struct("word", "weight", "holders")))
    wanted = saved(weighed.groupBy("search").agg(weights.alias("weights")), "searches")

    shared = F.filter("weights", lambda w: F.array_contains("words", w["word"]))
    score = F.aggregate(shared, F.lit(0).cast("long"), lambda total, w: total + w["weight"])
    scored = candidates(wanted, placed, k).join(placed, "place").join(wanted, "search")
    scored = scored.select("search", "id", "place", score.alias("score"))
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "place"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("search", "rank", "id", "score")
