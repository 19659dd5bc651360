"""Distributed ranks equal a brute-force sort, also when one group holds most rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from hierarchy_engine.operators.ranking import global_rank, rank_within_groups


def test_global_rank_matches_sorted_order(spark):
    words = [f"w{(k * 7919) % 1000:04d}" for k in range(1000)]
    df = spark.createDataFrame([(w,) for w in words], "concept string").repartition(7)
    ranked = global_rank(df, ["concept"], "rank")
    assert {r.concept: r.rank for r in ranked.collect()} == {w: n for n, w in enumerate(sorted(words))}


def test_rank_within_a_hot_group(spark):
    # One parent holds 90% of the children; the rest are small groups.
    rows = [("hot", f"c{k:05d}") for k in range(900)] + [(f"p{k % 20}", f"d{k:05d}") for k in range(100)]
    df = spark.createDataFrame(rows, "parent string, child string").repartition(5)
    ranked = rank_within_groups(df, ["parent"], ["child"])
    got = {(r.parent, r.child): (r.rank, r.group_size) for r in ranked.collect()}
    expected = {}
    for parent in {p for p, _ in rows}:
        children = sorted(c for p, c in rows if p == parent)
        for n, child in enumerate(children):
            expected[(parent, child)] = (n + 1, len(children))
    assert got == expected


def test_rank_is_independent_of_partitioning(spark):
    df = spark.range(500).select(F.format_string("x%05d", F.col("id")).alias("concept"))
    a = {r.concept: r.rank for r in global_rank(df.repartition(3), ["concept"]).collect()}
    b = {r.concept: r.rank for r in global_rank(df.repartition(11), ["concept"]).collect()}
    assert a == b
