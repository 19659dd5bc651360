"""Jobs that simplify, repair, review and explain a hierarchy, on small hierarchies made up for the tests."""

from __future__ import annotations

from collections import Counter, defaultdict
from glob import glob

import pytest

from hierarchy_engine import plans
from hierarchy_engine.operators import siblings
from hierarchy_engine.operators.encoding import build_interval_index
from hierarchy_engine.workspace import job_root
from tests.conftest import data_dir, iri, write_tables


def named(rows) -> set[tuple]:
    """Rows with ``A`` for ``<urn:c:A>``."""
    return {tuple(v[len("<urn:c:") : -1] if isinstance(v, str) and v.startswith("<urn:c:") else v for v in r) for r in rows}


def edges(text: str) -> list[tuple[str, str]]:
    return [(iri(p), iri(c)) for p, c in text.split()]


def test_cycles_merge_and_redundant_edges_go(spark):
    # B C D and E F are cycles, linked twice; A reaches E, G and the first cycle directly and by detours.
    tables = write_tables(spark, edges=edges("AC BC CD DB BE DF EF FE FG AG AE GH AH AI II"))
    result = plans.simplify_hierarchy(spark, tables)
    assert named(result.collect()) == {("A", "B"), ("B", "E"), ("E", "G"), ("G", "H"), ("A", "I")}
    groups = spark.read.parquet(max(glob(f"{job_root(spark, 'simplify_hierarchy')}/run-*/concept_groups")))
    assert named(groups.collect()) == {*zip("ABCDEFGHI", "ABBBEEGHI")}
    assert build_interval_index(result).dictionary.count() == 6


def test_cycle_without_a_root_can_be_encoded_after_merging(spark):
    tables = write_tables(spark, edges=edges("BA AB BC CD BD"))
    result = plans.simplify_hierarchy(spark, tables)
    assert named(result.collect()) == {("A", "C"), ("C", "D")}
    assert build_interval_index(result).dictionary.count() == 3


def test_chains_follow_edges_and_count_every_answer(spark):
    hierarchy = edges("AB BC CD AD DE EB AF")
    facts = [("<urn:i:1>", iri(c)) for c in "DDEBAX"] + [("<urn:i:2>", iri("E"))]
    queries = [(1, iri("A")), (2, iri("A")), (3, iri("B")), (4, iri("F")), (5, iri("X")), (6, None)]
    tables = write_tables(spark, edges=hierarchy, facts=facts, queries=queries)
    got = named((r.query_id, r.matched_concept, r.n_facts, r.distance, "".join(sorted(named([r.path]).pop()))) for r in plans.explain_type_answers(spark, tables).collect())
    from_a = {("A", 1, 0, "A"), ("B", 1, 1, "AB"), ("D", 2, 1, "AD"), ("E", 2, 2, "ADE")}
    from_b = {("B", 1, 0, "B"), ("D", 2, 2, "BCD"), ("E", 2, 3, "BCDE")}
    assert got == {(q, *row) for q in (1, 2) for row in from_a} | {(3, *row) for row in from_b}


def test_chains_over_the_source_tables(spark):
    tables = f"{data_dir()}/sf0.001"
    known = {tuple(r) for r in plans.ingest_tbox(spark, tables).select("parent", "child").collect()}
    asked = {r.query_id: r.concept for r in spark.read.parquet(f"{tables}/type_queries.parquet").collect()}
    total = Counter()
    for r in plans.explain_type_answers(spark, tables).collect():
        assert r.path[0] == asked[r.query_id] and r.path[-1] == r.matched_concept and len(r.path) == r.distance + 1
        assert set(zip(r.path, r.path[1:])) <= known
        total[r.query_id] += r.n_facts
    assert total == Counter(r.query_id for r in plans.answer_type_queries_closure(spark, tables).collect())


def test_siblings_share_instances_through_subconcepts(spark):
    # B, C and D are children of A and of Z; D also lies below C. E is below B and C.
    hierarchy = edges("AB AC AD ZB ZC CD BE CE AF FF")
    facts = [("<urn:i:1>", iri("E")), ("<urn:i:1>", iri("E")), ("<urn:i:2>", iri("B")), ("<urn:i:2>", iri("D")), ("<urn:i:3>", iri("F")), ("<urn:i:3>", iri("X"))]
    tables = write_tables(spark, edges=hierarchy, facts=facts)
    assert named(plans.sibling_overlaps(spark, tables).collect()) == {("B", "C", 2), ("B", "D", 1)}


def test_parent_with_many_children_forms_no_pairs_without_a_shared_instance(spark):
    children = [iri(f"{k:05d}") for k in range(10_000)]
    facts = [(f"<urn:i:{k}>", c) for k, c in enumerate(children)] + [("<urn:i:7>", children[8]), ("<urn:i:7>", children[9])]
    tables = write_tables(spark, edges=[(iri("A"), c) for c in children], facts=facts)
    got = plans.sibling_overlaps(spark, tables)
    assert named(got.collect()) == {("00007", "00008", 1), ("00007", "00009", 1), ("00008", "00009", 1)}


def test_instances_with_the_same_types_are_one_numbered_set(spark):
    typed = spark.createDataFrame([("i1", 1), ("i1", 2), ("i2", 2), ("i2", 1), ("i3", 2)], "instance string, id long")
    sets = defaultdict(set)
    for r in siblings.type_combinations(typed).collect():
        assert isinstance(r.set_id, int)
        sets[r.set_id, r.n_instances].add(r.id)
    assert sorted((n, sorted(ids)) for (_, n), ids in sets.items()) == [(1, [2]), (2, [1, 2])]


def test_links_count_once_per_pair_of_types(spark):
    facts = [("<urn:i:1>", iri("B")), ("<urn:i:1>", iri("C")), ("<urn:i:1>", iri("A")), ("<urn:i:2>", iri("B")), ("<urn:c:B>", iri("C"))]
    linked = ["<urn:i:1> <p> <urn:i:2> .", "<urn:i:1> <p> <urn:i:2>.", "<urn:i:1> <q> <urn:i:2> .", "<urn:i:1> <p> <urn:i:1> .",
              "<urn:i:3> <p> <urn:i:2> .", "<urn:i:2> <p> <urn:i:3> .", "<urn:i:2> <p> <urn:i:9> ."]  # 3 is a record without a type, 9 is none
    tables = write_tables(spark, edges=edges("AB AC"), facts=facts, abox_lines=linked)
    got = named(plans.summarise_links_by_concept(spark, tables).collect())
    assert got == {("B", "<p>", "B", 2), ("C", "<p>", "B", 2), ("B", "<p>", "C", 1), ("C", "<p>", "C", 1), ("B", "<q>", "B", 1), ("C", "<q>", "B", 1)}


@pytest.mark.parametrize(
    "term, concept",
    [
        (" \t<http://x/a>\r\n", "<http://x/a>"),  # outer white space
        ("http://x/a", "<http://x/a>"),  # angle brackets
        ("<http://x/É>", "<http://x/é>"),  # letter case
        ("<HTTPS://x/a>", "<http://x/a>"),  # https, once letters are small
        ("<http://x/a/>", "<http://x/a>"),  # one final slash, inside the brackets
        ("<http://x/a", None),  # one bracket stays
        ("<http://x/a >", None),  # inner white space stays
        ("<http://x/a//>", None),  # so does a second slash
    ],
)
def test_each_step_of_the_spelling_form(spark, term, concept):
    from hierarchy_engine.operators.spelling import repair_candidates

    terms = spark.createDataFrame([(term,)], "term string")
    found = repair_candidates(terms, spark.createDataFrame([(concept or "<http://x/a>",)], "concept string")).collect()
    assert [(r.term, r.concept, r.n_candidates) for r in found] == ([(term, concept, 1)] if concept else [])


def test_repairs_name_every_candidate(spark):
    tables = write_tables(
        spark,
        edges=[("<http://x/A>", "<http://x/a>"), ("<http://x/A>", "<http://x/b>")],
        facts=[("<urn:i:1>", "<https://x/a>"), ("<urn:i:2>", "<https://x/a>"), ("<urn:i:1>", "<http://x/a>"), ("<urn:i:1>", "<http://x/zz>")],
        queries=[(1, "http://x/B"), (2, "<https://x/a>"), (3, None), (4, "<http://x/b>")],
    )
    got = {tuple(r) for r in plans.repair_unknown_concepts(spark, tables).collect()}
    assert got == {("<https://x/a>", "<http://x/A>", 2, 2, 1), ("<https://x/a>", "<http://x/a>", 2, 2, 1), ("http://x/B", "<http://x/b>", 1, 0, 1)}
