"""Properties on random hierarchies: both strategies agree and the encoding is well formed."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hierarchy_engine.operators import graph
from hierarchy_engine.operators.closure import build_closure_index
from hierarchy_engine.operators.encoding import EncodingError, build_interval_index, interval_index_checks


@st.composite
def hierarchies(draw):
    """A random DAG (parents have smaller numbers) plus optional back edges that close cycles."""
    n = draw(st.integers(min_value=2, max_value=14))
    edges = set()
    for child in range(1, n):
        for parent in draw(st.sets(st.integers(min_value=0, max_value=child - 1), min_size=1, max_size=3)):
            edges.add((parent, child))
    for _ in range(draw(st.integers(min_value=0, max_value=2))):
        a, b = draw(st.integers(0, n - 1)), draw(st.integers(0, n - 1))
        if a > b:
            edges.add((a, b))
    facts = draw(st.lists(st.tuples(st.integers(0, 5), st.integers(0, n + 1)), max_size=20))
    return sorted(edges), facts, n


def _frames(spark, edges, facts, n):
    def name(k: int) -> str:
        return f"<c{k:02d}>"

    e = spark.createDataFrame([(name(p), name(c)) for p, c in edges], "parent string, child string")
    f = spark.createDataFrame(
        [("f.nt", i, f"<i{x}>", name(c)) for i, (x, c) in enumerate(facts)],
        "src string, line_no bigint, instance string, concept string",
    )
    w = spark.createDataFrame([(k, name(k)) for k in range(n)], "query_id bigint, concept string")
    return e, f, w


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(hierarchies())
def test_random_hierarchies(spark, case):
    edges, facts, n = case
    e, f, w = _frames(spark, edges, facts, n)
    forest = graph.spanning_forest(e)
    extra = graph.extra_edges(e, forest)
    assert forest.count() + extra.count() == e.count()
    assert forest.unionByName(extra).exceptAll(e).isEmpty()
    closure = build_closure_index(e)
    assert closure.ids.select("id").distinct().count() == closure.ids.count()
    try:
        index = build_interval_index(e)
    except EncodingError:
        return
    checks = interval_index_checks(index.dictionary, graph.concepts(e)).first()
    assert checks.ids_unique and checks.nested_or_disjoint and checks.n_encoded == checks.n_concepts
    by_interval = Counter(map(tuple, index.instances(f, w).collect()))
    by_closure = Counter(map(tuple, closure.instances(f, w).collect()))
    assert by_interval == by_closure
    reshuffled = build_interval_index(e.repartition(5).orderBy("child"))
    assert reshuffled.dictionary.exceptAll(index.dictionary).isEmpty()
