"""Boundaries of the interval encoding and the closure: width, cycles, repeats, empty input."""

from __future__ import annotations

import pytest

from hierarchy_engine import plans
from hierarchy_engine.operators.encoding import EncodingError
from tests.conftest import iri, write_tables


def chain(n: int) -> list[tuple[str, str]]:
    # Names sort in chain order: k00 < k01 < ...
    return [(iri(f"k{k:02d}"), iri(f"k{k + 1:02d}")) for k in range(n - 1)]


def test_nested_cover_counts_each_fact_once(spark):
    folder = write_tables(
        spark,
        edges=[(iri("A"), iri("D")), (iri("D"), iri("E")), (iri("X"), iri("D")), (iri("X"), iri("E"))],
        facts=[("<urn:i:1>", iri("E"))],
        queries=[(0, iri("X"))],
    )
    cover = plans.interval_cover(spark, folder).collect()
    assert len(cover) == 3
    assert sum(1 for r in cover if not r.outermost) == 1
    assert plans.answer_type_queries_interval(spark, folder).count() == 1
    assert plans.answer_type_queries_closure(spark, folder).count() == 1


def test_32_bit_boundary(spark):
    folder = write_tables(spark, edges=chain(32))
    root = [r for r in plans.build_interval_index(spark, folder).collect() if r.concept == iri("k00")][0]
    assert (root.lo, root.hi) == (2**31, 2**32)
    assert plans.build_closure_index(spark, folder).count() == 496


def test_widest_code_fits(spark):
    folder = write_tables(spark, edges=chain(62))
    root = [r for r in plans.build_interval_index(spark, folder).collect() if r.concept == iri("k00")][0]
    assert (root.lo, root.hi) == (2**61, 2**62)
    checks = plans.interval_index_checks(spark, folder).first()
    assert checks.fits and checks.ids_unique and checks.nested_or_disjoint and checks.width == 62


def test_too_wide_fails_but_closure_works(spark):
    folder = write_tables(spark, edges=chain(63))
    with pytest.raises(EncodingError):
        plans.build_interval_index(spark, folder)
    assert plans.build_closure_index(spark, folder).count() == 1953
    stats = plans.hierarchy_stats(spark, folder).first()
    assert stats.width is None and stats.n_closure_pairs == 1953


def test_cycle_in_forest_fails_interval_build(spark):
    folder = write_tables(spark, edges=[(iri("A"), iri("B")), (iri("B"), iri("A")), (iri("B"), iri("C"))])
    with pytest.raises(EncodingError):
        plans.build_interval_index(spark, folder)
    assert plans.build_closure_index(spark, folder).count() == 6
    assert {r.concept for r in plans.forest_unreached_concepts(spark, folder).collect()} == {
        iri("A"),
        iri("B"),
        iri("C"),
    }
    assert {r.concept for r in plans.cyclic_concepts(spark, folder).collect()} == {iri("A"), iri("B")}


def test_cycle_through_extra_edge(spark):
    folder = write_tables(
        spark,
        edges=[(iri("A"), iri("B")), (iri("B"), iri("C")), (iri("C"), iri("B"))],
        facts=[("<urn:i:1>", iri("B")), ("<urn:i:2>", iri("C"))],
        queries=[(0, iri("C"))],
    )
    by_interval = sorted(r.concept for r in plans.subconcepts_by_interval(spark, folder).collect())
    by_closure = sorted(r.concept for r in plans.subconcepts_by_closure(spark, folder).collect())
    assert by_interval == by_closure == [iri("B"), iri("C")]
    assert plans.strategy_mismatches(spark, folder).count() == 0
    strict = sorted(r.concept for r in plans.strict_subconcepts(spark, folder).collect())
    assert strict == [iri("B")]
    assert plans.inherited_instances(spark, folder).count() == 1


def test_repeated_edge_lines_count_once(spark):
    edges = [(iri("R"), iri("A")), (iri("A"), iri("B")), (iri("B"), iri("C")), (iri("B"), iri("C")), (iri("B"), iri("C"))]
    folder = write_tables(spark, edges=edges)
    assert plans.multi_parent_concepts(spark, folder).count() == 0
    assert plans.build_closure_index(spark, folder).count() == 6
    dup = plans.duplicate_edges(spark, folder).collect()
    assert [(r.parent, r.child, r.n_lines) for r in dup] == [(iri("B"), iri("C"), 3)]


def test_self_edge_is_kept_and_cyclic(spark):
    folder = write_tables(spark, edges=[(iri("A"), iri("B")), (iri("B"), iri("B"))])
    assert {r.concept for r in plans.cyclic_concepts(spark, folder).collect()} == {iri("B")}
    counts = {r.concept: r.n_parents for r in plans.parent_counts(spark, folder).collect()}
    assert counts == {iri("B"): 2}


def test_unknown_and_null_queries(spark):
    folder = write_tables(
        spark,
        edges=[(iri("A"), iri("B"))],
        facts=[("<urn:i:1>", iri("B"))],
        queries=[(0, iri("A")), (1, None), (2, " " + iri("A")), (3, iri("a"))],
    )
    reasons = {r.query_id: r.reason for r in plans.unresolved_queries(spark, folder).collect()}
    assert reasons == {1: "null", 2: "unknown", 3: "unknown"}
    counts = {r.query_id: (r.n_interval, r.n_closure, r.agree) for r in plans.run_type_query_benchmark(spark, folder).collect()}
    assert counts == {0: (1, 1, True), 1: (0, 0, True), 2: (0, 0, True), 3: (0, 0, True)}


def test_empty_hierarchy(spark):
    folder = write_tables(spark)
    assert plans.concepts(spark, folder).count() == 0
    assert plans.build_interval_index(spark, folder).count() == 0
    assert plans.build_closure_index(spark, folder).count() == 0
    stats = plans.hierarchy_stats(spark, folder).first()
    assert (stats.n_concepts, stats.n_roots, stats.width, stats.n_closure_pairs) == (0, 0, None, 0)
    assert plans.answer_type_queries_closure(spark, folder).count() == 0


@pytest.mark.parametrize("fanout, bits", [(1, 1), (2, 2), (3, 2), (4, 3), (7, 3), (8, 4)])
def test_fanout_bit_width(spark, fanout, bits):
    folder = write_tables(spark, edges=[(iri("P"), iri(f"c{k}")) for k in range(fanout)])
    rows = plans.sibling_codes(spark, folder).collect()
    assert {r.local_bits for r in rows} == {bits}
    assert sorted(r.local_id for r in rows) == list(range(1, fanout + 1))


def _growth_by_search(edges: list[tuple[str, str]]) -> list[tuple[int, int, int, int]]:
    """Rounds of the closure from a breadth-first search out of every concept."""
    children: dict[str, set[str]] = {}
    for p, c in edges:
        children.setdefault(p, set()).add(c)
    lengths: list[tuple[int, bool]] = []
    for start in {x for e in edges for x in e}:
        seen: dict[str, int] = {}
        frontier, k = {start}, 0
        while frontier:
            k += 1
            frontier = {c for n in frontier for c in children.get(n, ())} - set(seen)
            for c in frontier:
                seen[c] = k
        lengths += [(k, d == start) for d, k in seen.items()]
    rows, total = [], 0
    for k in sorted({k for k, _ in lengths}):
        new = sum(1 for j, _ in lengths if j == k)
        total += new
        rows.append((k, new, sum(1 for j, s in lengths if j == k and s), total))
    return rows


def test_closure_growth_matches_search(spark):
    edges = [
        *chain(5),
        (iri("k00"), iri("k03")),
        (iri("E"), iri("F")),
        (iri("F"), iri("G")),
        (iri("G"), iri("E")),
        (iri("G"), iri("k01")),
        (iri("H"), iri("H")),
    ]
    # The shortcut edge is repeated to check it is counted once.
    folder = write_tables(spark, edges=edges + [(iri("k00"), iri("k03"))])
    first = [tuple(r) for r in plans.closure_growth_by_round(spark, folder).orderBy("round").collect()]
    assert first == _growth_by_search(edges)
    assert first[-1][3] == plans.build_closure_index(spark, folder).count()
    # A second run reads the stored rounds back.
    again = [tuple(r) for r in plans.closure_growth_by_round(spark, folder).orderBy("round").collect()]
    assert again == first
