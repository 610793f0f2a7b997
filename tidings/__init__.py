"""tidings: headline word tracking on Apache Spark.

The library turns stored listing pages of news sites into headline records,
loads the crawler's message topics into insert-only keyed tables, and counts
how often each headline word appears per time window.  Batch jobs and
Structured Streaming jobs share the same Column and DataFrame functions.

Layout:

* ``tidings.functions``  Column expressions: tokenizer, content ids, time buckets.
* ``tidings.sources``    Table readers, message decoding and encoding, topic streams.
* ``tidings.operators``  DataFrame operators: dedup, keyed insert, trend counts,
                         changelog reads, ranking, card extraction.
* ``tidings.plans``      Named jobs over a folder of tables, ``job(spark, base_dir)``.
* ``tidings.streaming``  Streaming loads and trend counts with checkpoints.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
