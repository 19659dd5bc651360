"""Salted joins return exactly the rows of a plain join, with and without hot keys."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from hierarchy_engine.operators.salting import hot_keys, salted_join


def _big(spark):
    # Key "hot" holds 70% of the rows; the rest spread over 30 keys.
    hot = spark.range(7000).select(F.lit("hot").alias("k"), F.col("id").alias("row"))
    cold = spark.range(3000).select(F.format_string("k%02d", F.col("id") % 30).alias("k"), (F.col("id") + 7000).alias("row"))
    return hot.unionByName(cold)


def test_hot_key_detected_with_salt_count(spark):
    rows = hot_keys(_big(spark), "k", partitions=8).collect()
    assert [r.k for r in rows] == ["hot"]
    assert rows[0]._n_salt == 6  # 7000 rows over a share of 1250 per task


def test_salted_join_equals_plain_join(spark):
    big = _big(spark)
    small = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("k01", 3), ("k29", 4), ("none", 5)], "k string, q int"
    )
    plain = Counter(map(tuple, big.join(small, "k").select("k", "row", "q").collect()))
    salted = Counter(map(tuple, salted_join(big, small, "k", ["row"], hot=hot_keys(big, "k", 8)).select("k", "row", "q").collect()))
    assert salted == plain
    assert sum(plain.values()) == 7000 * 2 + 100 + 100


def test_no_hot_key_means_plain_join(spark):
    even = spark.range(1000).select(F.format_string("k%03d", F.col("id") % 100).alias("k"), F.col("id").alias("row"))
    assert hot_keys(even, "k", partitions=8) is None
