"""A nine-concept hierarchy with two roots and three multi-parent concepts, worked by hand."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from hierarchy_engine import plans
from hierarchy_engine.operators.encoding import interval_index_checks
from hierarchy_engine.workspace import job_root
from tests.conftest import write_tables

NAMES = "ABCDEFGHZ"
EDGES = ["AB", "AC", "BD", "CD", "BE", "DF", "EG", "FG", "ZH", "ZC"]  # parent, child
FACTS = ["1A", "2D", "2F", "3G", "3G", "4C", "5H", "6E", "7X"]  # instance, concept; 3G twice, X unknown

# concept: (code bits, lo, hi) with W = 7
DICTIONARY = {
    "A": (2, 32, 64),
    "B": (4, 40, 48),
    "D": (6, 42, 44),
    "F": (7, 43, 44),
    "E": (6, 44, 46),
    "G": (7, 45, 46),
    "C": (4, 48, 56),
    "Z": (2, 64, 96),
    "H": (3, 80, 96),
}
# concept: (answers with the concept, distinct instances, answers without the concept itself)
ANSWER_SIZES = {
    "A": (7, 5, 6),
    "B": (5, 3, 5),
    "D": (4, 2, 3),
    "F": (3, 2, 2),
    "E": (3, 2, 2),
    "G": (2, 1, 0),
    "C": (5, 3, 4),
    "Z": (6, 4, 6),
    "H": (1, 1, 0),
}


def c(name: str) -> str:
    return f"<{name}>"


def i(name: str) -> str:
    return f"<urn:i:{name}>"


@pytest.fixture(scope="module")
def golden(spark):
    return write_tables(
        spark,
        edges=[(c(e[0]), c(e[1])) for e in EDGES],
        facts=[(i(f[0]), c(f[1])) for f in FACTS],
        queries=[(n, c(name)) for n, name in enumerate(NAMES)],
    )


def by_query(rows):
    return {NAMES[r[0]]: r for r in rows}


def test_dictionary(spark, golden):
    rows = plans.build_interval_index(spark, golden).collect()
    got = {r["concept"][1:-1]: (r["bits"], r["lo"], r["hi"]) for r in rows}
    assert got == DICTIONARY


@pytest.mark.parametrize(
    ("change", "failed"),
    [
        ({}, {}),
        ({"H": None}, {"n_encoded": 8}),
        ({"D": (6, 44, 46)}, {"ids_unique": False}),
        ({"B": (4, 40, 50)}, {"nested_or_disjoint": False}),
        ({"B": (4, 41, 49)}, {"nested_or_disjoint": False}),
        ({"G": (63, 45, 46)}, {"width": 63, "fits": False}),
    ],
)
def test_checks_find_a_broken_dictionary(spark, change, failed):
    rows = [(c(name), *code) for name, code in (DICTIONARY | change).items() if code]
    dictionary = spark.createDataFrame(rows, "concept string, bits int, lo bigint, hi bigint")
    concepts = spark.createDataFrame([(c(name),) for name in NAMES], "concept string")
    healthy = {"n_concepts": 9, "n_encoded": 9, "ids_unique": True, "nested_or_disjoint": True, "width": 7, "fits": True}
    assert interval_index_checks(dictionary, concepts).first().asDict() == healthy | failed


def test_exceptions(spark, golden):
    rows = plans.exception_index(spark, golden).collect()
    assert sorted((r.parent_lo, r.child_lo, r.child_bits) for r in rows) == [(43, 45, 7), (48, 42, 6), (64, 48, 4)]


def test_cover_of_z_needs_three_hops(spark, golden):
    rows = plans.interval_cover(spark, golden).collect()
    cover_z = sorted((r.lo, r.hi) for r in rows if r.query_id == NAMES.index("Z"))
    assert cover_z == [(42, 44), (45, 46), (48, 56), (64, 96)]


def test_closure_size(spark, golden):
    assert plans.build_closure_index(spark, golden).count() == 22


def test_answer_sizes(spark, golden):
    interval = Counter(r.query_id for r in plans.answer_type_queries_interval(spark, golden).collect())
    closure = Counter(r.query_id for r in plans.answer_type_queries_closure(spark, golden).collect())
    variants = {r.query_id: r for r in plans.answer_variant_counts(spark, golden).collect()}
    for name, (n_default, n_distinct, n_inherited) in ANSWER_SIZES.items():
        q = NAMES.index(name)
        assert interval[q] == n_default, name
        assert closure[q] == n_default, name
        assert (variants[q].n_default, variants[q].n_distinct, variants[q].n_inherited) == (
            n_default,
            n_distinct,
            n_inherited,
        ), name


def test_strategies_agree(spark, golden):
    assert plans.strategy_mismatches(spark, golden).count() == 0
    rows = plans.run_type_query_benchmark(spark, golden).collect()
    assert all(r.agree for r in rows)


def test_benchmark_times_every_step_on_later_runs_too(spark, golden):
    folders = Path(job_root(spark, "run_type_query_benchmark"))
    for _ in range(2):
        earlier = set(folders.glob("run-*"))
        plans.run_type_query_benchmark(spark, golden)
        (new,) = set(folders.glob("run-*")) - earlier
        steps = {r.step: r.seconds for r in spark.read.parquet(f"{new}/timings").collect()}
        assert list(sorted(steps)) == ["closure_answers", "closure_build", "interval_answers", "interval_build", "interval_fact_encoding"]
        assert min(steps.values()) > 0
        assert spark.read.parquet(f"{new}/encoded_facts").count() == len(FACTS) - 1


def test_single_concept(spark, golden):
    assert plans.instances_of_concept(spark, golden, c("B")).count() == 5
    assert plans.instances_of_concept(spark, golden, c("B"), include_self=False).count() == 5
    assert plans.instances_of_concept(spark, golden, c("G"), include_self=False).count() == 0
    with pytest.raises(ValueError, match="<X>"):
        plans.instances_of_concept(spark, golden, c("X"))
