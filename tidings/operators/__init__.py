"""DataFrame operators: dedup, keyed insert, trend counts, changelog reads, ranking."""
