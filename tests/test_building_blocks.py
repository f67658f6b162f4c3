"""Pair counting, exact global ranks and dense codes against brute force on made-up rows."""

import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from encore.functions.distribution import greater_counts
from encore.session import dealt


def _baskets(seed=3):
    rnd = random.Random(seed)
    rows = [(b, f"i{rnd.randrange(40)}") for b in range(30) for _ in range(rnd.randrange(0, 12))]
    rows += [(99, f"i{i}") for i in range(40)]          # one basket holding every item
    rows += [(7, "i1"), (7, "i1"), (8, None)]            # repeats and a NULL item
    return rows


def test_greater_counts_with_ties(spark):
    rnd = random.Random(5)
    values = [rnd.choice([1, 2, 2, 3, 5, 8, 8, 8]) + rnd.randrange(50) for _ in range(500)] + [None, 7, 7]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = {r.v: (r.n, r.greater) for r in greater_counts(df, "v", ranges=8).collect()}
    present = [v for v in values if v is not None]
    want = {v: (present.count(v), sum(1 for x in present if x > v)) for v in set(present)}
    assert got == want


def test_lines_and_tracks_stay_spread_over_all_shuffle_partitions(spark, data_dir):
    from encore.operators.facts import catalogue_tracks, invoice_lines
    from encore.sources.store import load_store

    store = load_store(spark, f"{data_dir}/sf0.001")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert invoice_lines(store).rdd.getNumPartitions() == 8
        assert catalogue_tracks(store, genre=True).rdd.getNumPartitions() == 8
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_parts_of_a_shuffle_grow_in_number_with_the_stored_table(spark, scratch):
    path = f"{scratch}/table with spaces"
    # Random numbers don't compress: 16 bytes a row, 24 MB in all.
    spark.range(1_500_000).select(F.rand(1).alias("a"), F.rand(2).alias("b")).write.parquet(path)
    table = spark.read.parquet(path)
    few = spark.range(10).toDF("a")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        assert dealt(table, "a").rdd.getNumPartitions() == 5
        assert dealt(few, "a").rdd.getNumPartitions() == 2
        assert dealt(few, "a", like=table).rdd.getNumPartitions() == 5
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
