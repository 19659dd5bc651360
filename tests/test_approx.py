"""Sketch-based estimates stay within tolerance of the exact counts."""

from __future__ import annotations

from hierarchy_engine import plans
from tests.compare import close_enough
from tests.conftest import data_dir


def test_extent_estimates(spark):
    tables = f"{data_dir()}/sf0.001"
    exact = {r.concept: r.n_instances for r in plans.concept_extent_sizes(spark, tables).collect()}
    estimated = {r.concept: r.est_instances for r in plans.approx_concept_extent_sizes(spark, tables).collect()}
    assert estimated.keys() == exact.keys()
    assert all(close_enough(estimated[c], exact[c]) for c in exact)


def test_per_query_estimates(spark):
    tables = f"{data_dir()}/sf0.001"
    exact = {}
    for r in plans.distinct_instances(spark, tables).collect():
        exact[r.query_id] = exact.get(r.query_id, 0) + 1
    estimated = {r.query_id: r.est_instances for r in plans.approx_distinct_instances_per_query(spark, tables).collect()}
    resolved = {r.query_id for r in plans.concept_bounds(spark, tables).collect()}
    assert estimated.keys() == resolved
    assert all(close_enough(estimated[q], exact.get(q, 0)) for q in estimated)
