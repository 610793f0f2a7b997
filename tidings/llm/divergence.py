"""Quality rules that compare a document's histograms with its language's.

Everything is a DataFrame expression, so it runs inside the scan's tasks.  All
documents of a language give its reference and limits.  Only word counts and
distances are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.session import new_run_dir

# With more words the chance differences of short documents outweigh those between languages.
COMMON_WORDS = 30
LEAST_WORDS = 50
CLASS_LIMIT = 0.25
# A language limits the word distance of a length only if it has so many documents of it.
LEAST_EXAMPLES = 30
# How far over the median a distance may be, as a multiple of what the lowest
# tenth lies under it.  Only that side is free of junk and wrong labels.
SPREAD = 2

SYMBOLS = "#*$%&|<>"
# Characters counted by class; the rest of a text is letters and other signs.
CLASSES = {
    "symbols": SYMBOLS,
    "digits": "0123456789",
    "stops": ".,;:!?",
    "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
}


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _joined_hashes(runs: str, gap: int) -> Column:
    """Hashes of each run joined to the one ``gap`` places on."""
    return F.expr(
        f"zip_with(slice({runs}, 1, greatest(size({runs}) - {gap}, 0)),"
        f" slice({runs}, {gap + 1}, size({runs})), (a, b) -> xxhash64(a, b))"
    )


def distance(left: str, right: str) -> Column:
    """Jensen-Shannon distance of two count arrays, from 0 (alike) to 1."""
    part = "if({0} > 0, {0} * log2(2 * {0} / (p + q)), 0)"
    share = "transform({0}, n -> n / aggregate({0}, 0D, (a, x) -> a + x))"
    terms = f"({part.format('p')} + {part.format('q')}) / 2"
    total = f"aggregate(zip_with({share.format(left)}, {share.format(right)}, (p, q) -> {terms}), 0D, (a, x) -> a + x)"
    return F.expr(f"sqrt(greatest({total}, 0))")


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id, lang, words`` and counts of every document.

    Words are runs without space, tab, new line, vertical tab, form feed and
    carriage return.  ``n_dup_lines`` counts lines with a word that equal an
    earlier line, ``n_repeat_words`` the words inside 8-word windows that the
    text has twice or more.  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^ \t-\r]"))
    # Most characters are small letters; without them the classes count faster.
    signs = F.regexp_replace(text, "[a-z]+", "")
    frame = (
        documents.withColumn("signs", signs)
        .select(
            F.col("doc_id").cast("long"),
            F.col("lang").cast("string"),
            F.when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, r"[ \t-\r]+"))
            .alias("words"),
            lines.alias("lines"),
            F.length(text).alias("n_characters"),
            _count(F.col("signs"), " \t\n\x0b\f\r").alias("n_spaces"),
            *(_count(F.col("signs"), members).alias(name) for name, members in CLASSES.items()),
        )
        .withColumn("n_dup_lines", F.size("lines") - F.size(F.array_distinct("lines")))
        .drop("lines")
        .withColumn("twos", _joined_hashes("words", 1))
        .withColumn("fours", _joined_hashes("twos", 2))
        .withColumn("windows", _joined_hashes("fours", 4))
        .drop("twos", "fours")
    )
    placed = F.expr(
        "if(size(windows) = size(array_distinct(windows)), null,"
        " sort_array(transform(windows, (h, i) -> struct(h, i))))"
    )
    repeated = F.expr(
        "sort_array(transform(filter(placed, (w, i) -> w.h = get(placed, i - 1).h or w.h = get(placed, i + 1).h), w -> w.i))"
    )
    covered = F.expr("8 + aggregate(transform(at, (x, i) -> if(i = 0, 0, least(8, x - at[i - 1]))), 0, (a, x) -> a + x)")
    return (
        frame.withColumn("placed", placed)
        .drop("windows")
        .withColumn("at", repeated)
        .drop("placed")
        .withColumn("n_repeat_words", F.when(F.size("at") > 0, covered).otherwise(0))
        .drop("at")
    )


def _class_counts() -> Column:
    letters = F.col("n_characters") - F.col("n_spaces")
    for name in CLASSES:
        letters = letters - F.col(name)
    return F.array(*(c.cast("double") for c in (F.col("n_spaces"), *map(F.col, CLASSES), letters)))


def language_references(statistics: DataFrame) -> DataFrame:
    """``ref_lang, ref_classes, ref_words, ref_longest, ref_counts``: the character
    classes and most common words of each language's documents, the bytes of the
    longest such word, and at the end of ``ref_counts`` how many other words they have.
    """
    parts = [F.sum(_class_counts()[k]) for k in range(len(CLASSES) + 2)]
    classes = statistics.groupBy("lang").agg(F.array(*parts).alias("ref_classes"))
    counts = statistics.select("lang", F.explode("words").alias("word")).groupBy("lang", "word").count()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    totals = counts.groupBy("lang").agg(F.sum("count").alias("all"))
    common = (
        counts.withColumn("rank", rank)
        .where(F.col("rank") <= COMMON_WORDS)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias("top"))
    )
    other = F.col("all") - F.expr("aggregate(top.count, 0L, (a, x) -> a + x)")
    return classes.join(common, "lang").join(totals, "lang").select(
        F.col("lang").alias("ref_lang"),
        "ref_classes",
        F.col("top.word").alias("ref_words"),
        F.array_max(F.transform("top.word", F.octet_length)).alias("ref_longest"),
        F.concat("top.count", F.array(other)).cast("array<double>").alias("ref_counts"),
    )


def _length_band() -> Column:
    """Documents whose word counts have the same power of two below them are one band."""
    return F.floor(F.log2(F.size("words"))).cast("int")


def with_distances(statistics: DataFrame, references: DataFrame) -> DataFrame:
    """``statistics`` with ``class_distance`` and ``word_distance`` to the
    reference of the document's language; null for short documents."""
    # ``common`` has each common word's place in the reference.  Sorted together
    # with one more of every place, two places start one further apart than the first occurs.
    every = F.sequence(F.lit(1), F.size("ref_words") + 1)
    own = F.expr("zip_with(slice(starts, 1, size(ref_words)), slice(starts, 2, size(ref_words)), (a, b) -> b - a - 1D)")
    # Most words are longer than any common one, which shows without a search.
    place = "transform(words, word -> if(octet_length(word) > ref_longest, 0, cast(array_position(ref_words, word) as int)))"
    long_enough = F.size("words") >= LEAST_WORDS
    return (
        statistics.join(references, F.col("lang") == F.col("ref_lang"), "left")
        .withColumn("places", F.expr(place))
        .withColumn("common", F.array_remove("places", 0))
        .withColumn("ordered", F.sort_array(F.concat("common", every)))
        .withColumn("starts", F.transform(every, lambda place: F.array_position("ordered", place)))
        .withColumn(
            "counts",
            F.concat(own, F.array((F.size("words") - F.size("common")).cast("double"))),
        )
        .withColumn("classes", _class_counts())
        .withColumn("class_distance", F.when(long_enough, distance("classes", "ref_classes")))
        .withColumn("word_distance", F.when(long_enough, distance("counts", "ref_counts")))
    )


def distance_limits(compared: DataFrame) -> DataFrame:
    """``limit_lang, limits``: the largest word distance that each language allows
    in each band of document lengths, from the distances of its own documents."""
    group = Window.partitionBy("lang", "band")
    place = F.row_number().over(group.orderBy("word_distance")) - 1
    ordered = (
        compared.where("lang is not null and word_distance is not null")
        .select("lang", "band", "word_distance", place.alias("place"), F.count("*").over(group).alias("n"))
        .where(F.col("n") >= LEAST_EXAMPLES)
    )

    def quantile(share: float) -> Column:
        """Between two distances, each counts by how near it is."""
        gap = F.abs(F.col("place") - share * (F.col("n") - 1))
        return F.sum(F.col("word_distance") * F.greatest(F.lit(0.0), 1 - gap))

    low, middle = quantile(0.1), quantile(0.5)
    return (
        ordered.groupBy("lang", "band")
        .agg((middle + SPREAD * (middle - low)).alias("most"))
        .groupBy(F.col("lang").alias("limit_lang"))
        .agg(F.collect_list(F.struct("band", "most")).alias("limits"))
    )


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """Counts, distances and a verdict for every document.

    ``class_distance`` and ``word_distance`` compare a document with the
    reference of its ``lang``.  They are null, and reject nothing, for a
    document with fewer than ``LEAST_WORDS`` words or without a reference.
    ``word_limit`` is what the language allows a document of this length; longer
    documents come closer to their language, so limits of shorter ones hold for
    them too.  It is null, and rejects nothing, where a language has too few
    documents to tell.  ``base_failed`` is true under 20 words or where over 30 %
    of the words repeat; ``kept`` asks for that to be false and both distances to
    be within their limits.  Repeated rows are judged each.
    """
    spark = documents.sparkSession
    work = new_run_dir(spark, "language-references")

    # Written first, so that Spark knows their size and broadcasts them only if they are small.
    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    statistics = text_statistics(documents)
    references = saved(language_references(statistics.where("lang is not null")), "references")
    failed = (F.size("words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.size("words"))
    compared = with_distances(statistics, references).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        (F.col("n_characters") - F.col("n_spaces")).cast("long").alias("word_chars"),
        F.col("symbols").cast("long").alias("n_symbols"),
        F.col("n_dup_lines").cast("long").alias("n_dup_lines"),
        F.col("n_repeat_words").cast("long").alias("n_repeat_words"),
        failed.alias("base_failed"),
        "class_distance",
        "word_distance",
        "lang",
        _length_band().alias("band"),
    )
    compared = saved(compared, "compared")
    limits = saved(distance_limits(compared), "limits")
    allowed = F.array_min(
        F.transform(F.filter("limits", lambda x: x["band"] <= F.col("band")), lambda x: x["most"])
    )
    judged = compared.join(limits, F.col("lang") == F.col("limit_lang"), "left").withColumn("word_limit", allowed)
    alike = F.coalesce(F.col("class_distance") <= CLASS_LIMIT, F.lit(True)) & F.coalesce(
        F.col("word_distance") <= F.col("word_limit"), F.lit(True)
    )
    return judged.select(
        *compared.columns[:7],
        (~F.col("base_failed") & alike).alias("kept"),
        "class_distance",
        "word_distance",
        "word_limit",
    )
