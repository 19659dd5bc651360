"""Both index objects answer the same workloads under every semantics variant."""

from __future__ import annotations

from collections import Counter

import pytest

from hierarchy_engine.operators.closure import build_closure_index
from hierarchy_engine.operators.encoding import build_interval_index

EDGES = [("A", "B"), ("A", "C"), ("B", "D"), ("C", "D"), ("B", "E"), ("D", "F"), ("E", "G"), ("F", "G"), ("Z", "H"), ("Z", "C")]
FACTS = [("1", "A"), ("2", "D"), ("2", "F"), ("3", "G"), ("3", "G"), ("4", "C"), ("5", "H"), ("6", "E"), ("7", "X")]


@pytest.fixture(scope="module")
def inputs(spark):
    edges = spark.createDataFrame([(f"<{p}>", f"<{c}>") for p, c in EDGES], "parent string, child string")
    facts = spark.createDataFrame(
        [("f.nt", n, f"<i{i}>", f"<{c}>") for n, (i, c) in enumerate(FACTS)],
        "src string, line_no bigint, instance string, concept string",
    )
    workload = spark.createDataFrame([(n, f"<{c}>") for n, c in enumerate("ABCDEFGHZ")], "query_id bigint, concept string")
    return edges, facts, workload


@pytest.mark.parametrize("include_self, distinct", [(True, False), (True, True), (False, False)])
def test_strategies_agree(spark, inputs, include_self, distinct):
    edges, facts, workload = inputs
    by_interval = build_interval_index(edges).instances(facts, workload, include_self, distinct)
    by_closure = build_closure_index(edges).instances(facts, workload, include_self, distinct)
    assert Counter(map(tuple, by_interval.collect())) == Counter(map(tuple, by_closure.collect()))


def test_subconcepts_without_self(spark, inputs):
    edges, _, workload = inputs
    got = {(r.query_id, r.concept) for r in build_interval_index(edges).subconcepts(workload, False).collect()}
    want = {(r.query_id, r.concept) for r in build_closure_index(edges).subconcepts(workload, False).collect()}
    assert got == want and (0, "<A>") not in got
