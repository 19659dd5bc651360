"""Queries that ask for the same concept share its answers."""

from __future__ import annotations

import pytest

from hierarchy_engine import plans
from hierarchy_engine.plans import queries
from hierarchy_engine.plans.context import HierarchyRun
from tests.conftest import iri, write_tables


@pytest.fixture(scope="module")
def tables(spark):
    edges = [("animal", "dog"), ("animal", "cat"), ("pet", "dog")]
    facts = [("a", "dog"), ("a", "dog"), ("a", "animal"), ("b", "cat")]
    queries = [*[(n, iri("animal")) for n in range(40)], (40, iri("pet")), (41, None), (42, iri("stone"))]
    return write_tables(spark, [(iri(p), iri(c)) for p, c in edges], [(iri(i), iri(c)) for i, c in facts], queries)


def test_every_query_gets_the_answers_of_its_concept(spark, tables):
    bag = sorted([(n, iri(i)) for n in range(40) for i in "aaab"] + [(40, iri("a"))] * 2)
    for job in (plans.answer_type_queries_interval, plans.answer_type_queries_closure):
        assert sorted((r.query_id, r.instance) for r in job(spark, tables).collect()) == bag
    assert sorted((r.query_id, r.instance) for r in plans.distinct_instances(spark, tables).collect()) == sorted(set(bag))
    counts = {r.query_id: (r.n_default, r.n_distinct, r.n_inherited) for r in plans.answer_variant_counts(spark, tables).collect()}
    assert counts == {n: (4, 2, 3) for n in range(40)} | {40: (2, 1, 2), 41: (0, 0, 0), 42: (0, 0, 0)}
    assert plans.strategy_mismatches(spark, tables).isEmpty()


def test_a_concept_is_followed_once_for_all_its_queries(spark, tables):
    run = HierarchyRun(spark, tables, "test")
    assert sorted(r.concept for r in run.asked.collect()) == [iri("animal"), iri("pet")]
    assert run.asked_cover.where("outermost").count() == 3


def test_answers_are_not_stored_before_they_are_returned(spark, tables):
    for job in (plans.typed_answers_with_source, plans.inherited_instances):
        assert any("fact_lines" in path for path in job(spark, tables).inputFiles()), job.__name__


def test_answers_only_one_strategy_gives_are_listed(spark, tables, monkeypatch):
    moved, right = [], queries._closure_answers

    def one_instance_renamed(run, subconcepts):
        moved.append(right(run, subconcepts).replace(iri("b"), iri("c"), "instance"))
        return moved[-1]

    monkeypatch.setattr(queries, "_closure_answers", one_instance_renamed)
    found = sorted(tuple(r) for r in plans.strategy_mismatches(spark, tables).collect())
    assert found == sorted([(n, iri("b"), 1, 0) for n in range(40)] + [(n, iri("c"), 0, 1) for n in range(40)])
    # The first pass only sums up the answers; the second reads those of the one concept that differs.
    assert [f.select("query_id").distinct().count() for f in moved] == [2, 1]
