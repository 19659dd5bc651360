"""Catalogue, related concepts, link queries and inheritance limits, on small hierarchies made up for the tests."""

from __future__ import annotations

from glob import glob
from math import log

from hierarchy_engine import plans
from tests.conftest import iri, write_tables

LABEL, COMMENT = "<http://vocab.example.org/schema#label>", "<http://vocab.example.org/schema#comment>"


def edges(text: str) -> list[tuple[str, str]]:
    return [(iri(p), iri(c)) for p, c in text.split()]


def test_links_to_instances_of_subconcepts(spark):
    facts = [("<i1>", iri("B")), ("<i1>", iri("C")), ("<i1>", iri("C")), ("<i2>", iri("A")), (iri("C"), iri("B"))]
    lines = ["<i2> <p> <i1> .", "<i2>\t<p> <i1>.", "<i2> <q> <i1> .", "<i1> <p> <i1> .", "<i7> <p> <i2> .",
             f"<i9> <p> {iri('C')} .", "<i1> <p> <i9> .", "<i1> <p> <i8> ."]  # i7 has no type, i8 is no record; naming C types i9 and is no link
    queries = [(1, iri("A")), (2, iri("B")), (3, iri("B")), (4, None), (5, iri("X")), (6, iri("D"))]
    tables = write_tables(spark, edges=edges("AB BC AD"), facts=facts, queries=queries, abox_lines=lines)
    got = sorted(tuple(r) for r in plans.answer_link_queries(spark, tables).collect())
    below_b = [("<i1>", "<p>", "<i1>"), ("<i2>", "<p>", "<i1>"), ("<i2>", "<q>", "<i1>"), ("<i1>", "<p>", "<i9>")]
    assert got == sorted([(q, *link) for q in (1, 2, 3) for link in below_b] + [(1, "<i7>", "<p>", "<i2>")])


def test_catalogue_lists_literals_as_written(spark):
    long = '"' + 'x\\"' * 50_000 + '"'
    said = [f'{iri("B")} {LABEL} "b"@en .', f'  {iri("B")}\t{LABEL}  "b"@en', f'{iri("B")} {LABEL} "Zé \\"q\\" ."^^<t> .', f'{iri("B")} {COMMENT} {long} .',
            f'{iri("B")} <other> "no" .', f'{iri("X")} {LABEL} "no concept" .', f'{iri("A")} {LABEL} "open .', f'{iri("A")} {LABEL} "a" "b" .']
    tables = write_tables(spark, edges=edges("AB AB AC CB"), facts=[("<i1>", iri("B")), ("<i1>", iri("C")), ("<i2>", iri("A"))], tbox_lines=said)
    got = {r.concept: tuple(r)[1:] for r in plans.concept_catalogue(spark, tables).collect()}
    assert got == {
        iri("A"): ([], [], [], 2, 2),
        iri("B"): (['"Zé \\"q\\" ."^^<t>', '"b"@en'], [long], [iri("A"), iri("C")], 0, 1),
        iri("C"): ([], [], [iri("A")], 1, 1),
    }


def test_related_concepts_equal_a_comparison_of_all_pairs(spark):
    # A tree of 60 concepts with second parents, a cycle between 5 and 40, a root of its own, and many ties.
    names = [f"{k:02d}" for k in range(60)]
    pairs = {(names[(k - 1) // 4], names[k]) for k in range(1, 60)} | {(names[k // 2], names[k]) for k in range(9, 60, 5)} | {("40", "05"), ("zz", "59")}
    facts = [(f"<i{k % 17}>", iri(names[k])) for k in range(0, 60) if k % 3]
    asked = ["00", "05", "17", "40", "59", "zz", "17"]
    tables = write_tables(spark, edges=[(iri(p), iri(c)) for p, c in sorted(pairs)], facts=facts, queries=[(q, iri(c)) for q, c in enumerate(asked)])

    below = {c: {c} for c in [*names, "zz"]}
    for _ in names:
        for p, c in pairs:
            below[p] |= below[c]
    ic = {c: 1 - log(len(d)) / log(len(below)) for c, d in below.items()}
    extent = {c: len({i for i, t in facts if t[len("<urn:c:") : -1] in d}) for c, d in below.items()}
    expected = []
    for q, c in enumerate(asked):
        shared = {d: max((ic[a] for a in below if {c, d} <= below[a]), default=0) for d in below if d != c and extent[d]}
        scored = sorted((-round(2 * s / (ic[c] + ic[d]), 9), -extent[d], d) for d, s in shared.items() if s > 0)
        expected += [(q, k, iri(d), -s, -n) for k, (s, n, d) in enumerate(scored[:10], 1)]
    got = [(r.query_id, r["rank"], r.concept, round(r.similarity, 9), r.n_instances) for r in plans.suggest_related_concepts(spark, tables).collect()]
    assert sorted(got) == expected
