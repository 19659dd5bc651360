"""Jobs that make many rows of few get more tasks as these rows grow, and repeat answers last."""

from conftest import iri, write_tables

from hierarchy_engine import plans


def _tables(spark):
    edges = [(iri("Top"), iri("A")), (iri("Top"), iri("B")), (iri("A"), iri("C")), (iri("B"), iri("C"))]
    facts = [("<urn:i:1>", iri("A")), ("<urn:i:1>", iri("C")), ("<urn:i:1>", iri("C")), ("<urn:i:2>", iri("B")), ("<urn:i:2>", iri("A"))]
    return write_tables(spark, edges, facts, [(1, iri("Top")), (2, iri("Top")), (3, iri("B")), (4, iri("C")), (5, None)])


def test_distinct_answers_are_found_before_queries_repeat_them(spark):
    found = plans.distinct_instances(spark, _tables(spark))
    one, two = "<urn:i:1>", "<urn:i:2>"
    assert sorted(tuple(r) for r in found.collect()) == [(1, one), (1, two), (2, one), (2, two), (3, one), (3, two), (4, one)]
    last_join = found._jdf.queryExecution().optimizedPlan().toString().split("Join", 1)[1].splitlines()[0]
    assert "_asked" not in last_join and "lo#" in last_join


def test_queries_for_one_concept_share_its_estimate(spark):
    found = plans.approx_distinct_instances_per_query(spark, _tables(spark))
    assert sorted((r.query_id, round(r.est_instances)) for r in found.collect()) == [(1, 2), (2, 2), (3, 2), (4, 1)]
    last_join = found._jdf.queryExecution().optimizedPlan().toString().split("Join", 1)[1].splitlines()[0]
    assert "_asked" in last_join
