"""Find licence notices in documents.

A text is cut into overlapping windows of two-word shingles.  Each window has a
one-permutation MinHash signature: shingle hashes fall into ``BINS`` bins and
the least of each bin counts.  Every bin is a band of its own, so a window is a
candidate as soon as one bin agrees with a notice.  With windows of 48 shingles
and 1,024 bins, another shingle hides a notice's one with a chance of about
2 %, so even a notice of two shingles is missed with a chance under 0.1 %.
Candidates are then checked for how many of the notice's shingles they contain.
Everything is a DataFrame expression without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEP = 24
BINS_SHIFT = 54  # leaves the upper 10 bits: 1,024 bins

# Notices as their licences word them.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "CC-BY-4.0": "licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "MPL-2.0": "subject to the terms of the Mozilla Public License, v. 2.0",
    "proprietary": "All rights reserved",
}


def _with_shingles(frame: DataFrame) -> DataFrame:
    """Turn ``text`` into ``shingles``, a hash for each two neighbouring words."""
    words = F.transform(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda word: F.xxhash64(word))
    return (
        frame.withColumn("text", words)
        .withColumn("next", F.expr("slice(text, 2, size(text))"))
        .withColumn(
            "shingles",
            F.zip_with(F.expr("slice(text, 1, size(next))"), "next", lambda a, b: F.xxhash64(a, b)),
        )
        .drop("text", "next")
    )


def license_notices(documents: DataFrame, notices: dict[str, str] = NOTICES, percent: int = 90) -> DataFrame:
    """``doc_id, licenses, windows`` of every document: the notices of which one
    window has at least ``percent`` of the shingles, and how many windows were
    candidates.

    Case and punctuation don't count.  A notice has 2 to ``STEP`` words.  Null
    and empty texts have none; repeated rows are scanned each.
    """
    spark = documents.sparkSession
    rows = spark.createDataFrame(sorted(notices.items()), "name string, text string")
    known = [(name, sorted(set(hashes))) for name, hashes in _with_shingles(rows).collect()]
    marks = sorted({h for _, hashes in known for h in hashes})
    templates = F.array(
        *(F.struct(F.lit(n).alias("name"), F.array(*map(F.lit, h)).alias("h")) for n, h in known)
    )
    windows = F.expr(
        f"transform(sequence(0, greatest(size(shingles) - 1, 0) div {STEP}),"
        f" k -> sort_array(slice(shingles, k * {STEP} + 1, {2 * STEP})))"
    )
    candidates = F.expr(
        f"filter(windows, w -> size(filter(w, (h, i) -> h in ({', '.join(f'{h}L' for h in marks)}) and"
        f" (i = 0 or shiftright(h, {BINS_SHIFT}) != shiftright(w[i - 1], {BINS_SHIFT})))) > 0)"
    )
    found = F.filter(
        templates,
        lambda t: F.exists(
            "candidates",
            lambda w: 100 * F.size(F.array_intersect(t["h"], w)) >= percent * F.size(t["h"]),
        ),
    )
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return (
        _with_shingles(texts)
        .withColumn("windows", windows)
        .withColumn("candidates", candidates)
        .select("doc_id", found["name"].alias("licenses"), F.size("candidates").alias("windows"))
    )
