"""A stopped closure build resumes after its last completed round and gives the same pairs."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hierarchy_engine.operators import iteration
from hierarchy_engine.operators.closure import PAIR_KEY, transitive_closure
from hierarchy_engine.operators.iteration import _KnownRows, semi_naive
from tests.conftest import SCRATCH


def _chain_edges(spark, n):
    return spark.range(n - 1).select(F.col("id").alias("parent_id"), (F.col("id") + 1).alias("child_id"))


def test_resume_after_stop(spark):
    edges = _chain_edges(spark, 12)
    state = tempfile.mkdtemp(prefix="rounds-", dir=SCRATCH)
    links = edges.select("parent_id", "child_id")
    seed = links.select(F.col("parent_id").alias("ancestor_id"), F.col("child_id").alias("descendant_id"))

    def extend(delta, _known):
        reached = delta.select("ancestor_id", F.col("descendant_id").alias("parent_id"))
        return reached.join(links, "parent_id").select("ancestor_id", F.col("child_id").alias("descendant_id"))

    calls = []

    def stops_in_third_round(delta, known):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return extend(delta, known)

    with pytest.raises(RuntimeError, match="stopped"):
        semi_naive(seed, stops_in_third_round, PAIR_KEY, state_dir=state)
    resumed = semi_naive(seed, extend, PAIR_KEY, state_dir=state)
    assert resumed.n_rounds > 3
    full = transitive_closure(edges)
    got = resumed.union()
    assert got.count() == 66
    assert got.exceptAll(full).isEmpty() and full.exceptAll(got).isEmpty()


def test_known_rows_are_not_shuffled_again(spark):
    known = _KnownRows(spark, PAIR_KEY)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for k in range(3):
            pairs = spark.range(k * 10, k * 10 + 10).selectExpr("id AS ancestor_id", "id + 1 AS descendant_id")
            known.add(known.write(pairs, tempfile.mkdtemp(prefix="pairs-", dir=SCRATCH) + "/rows"))
        fresh = known.without(spark.range(40).selectExpr("id AS ancestor_id", "id + 1 AS descendant_id"))
        plan = fresh._jdf.queryExecution().executedPlan().toString()
        # The candidates move once, the three known tables never.
        assert plan.count("LeftAnti") == 3 and plan.count("Exchange ") == 1, plan
        assert sorted(r.ancestor_id for r in fresh.collect()) == list(range(30, 40))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        known.release()


def test_short_loops_store_no_file_per_bucket(spark):
    state = tempfile.mkdtemp(prefix="rounds-", dir=SCRATCH)
    edges = spark.range(200).selectExpr("id AS parent_id", "id + 1000 AS child_id")
    assert transitive_closure(edges, state).count() == 200
    assert len(list(Path(state).glob("round-00000-*/*.parquet"))) < 8


def test_known_rows_move_into_buckets_once_they_are_many(spark, monkeypatch):
    edges = spark.createDataFrame([(n, n + 1) for n in range(9)] + [(n, n + 2) for n in range(8)], "parent_id long, child_id long")
    few = sorted(tuple(r) for r in transitive_closure(edges).collect())
    assert few == [(a, d) for a in range(10) for d in range(a + 1, 10)]
    moved, write = [], _KnownRows.write
    monkeypatch.setattr(iteration, "_ROWS_PER_BUCKET", 3)
    monkeypatch.setattr(_KnownRows, "write", lambda self, df, path: moved.append(path) or write(self, df, path))
    assert sorted(tuple(r) for r in transitive_closure(edges).collect()) == few
    assert moved


def test_known_rows_do_not_pass_through_the_driver(spark):
    known = _KnownRows(spark, PAIR_KEY)
    stored = _chain_edges(spark, 50).toDF(*PAIR_KEY)
    known.keep(stored, 49)
    fresh = known.without(_chain_edges(spark, 60).toDF(*PAIR_KEY))
    assert fresh.count() == 10
    assert "Broadcast" not in fresh._jdf.queryExecution().executedPlan().toString()
