"""What jobs leave behind: quarantined lines, build times, spread facts of popular concepts, and no cached tables."""

from __future__ import annotations

from glob import glob

import pytest
from pyspark.sql import functions as F

from hierarchy_engine import plans
from hierarchy_engine.plans.context import HierarchyRun
from hierarchy_engine.workspace import job_root
from tests.conftest import iri, write_tables

# Lines made up for the test: two terms only, and a literal object.
BAD_HIERARCHY, BAD_FACT = "<urn:c:X> <urn:p:subClassOf>", '<urn:i:1> <urn:p:name> "One" .'


@pytest.fixture(scope="module")
def tables(spark):
    return write_tables(
        spark,
        edges=[(iri("A"), iri("B")), (iri("B"), iri("C")), (iri("A"), iri("D"))],
        facts=[(f"<urn:i:{n}>", iri("B")) for n in range(4000)] + [("<urn:i:1>", iri("C")), ("<urn:i:1>", iri("A")), ("<urn:i:2>", iri("X"))],
        queries=[(1, iri("A")), (2, iri("B")), (3, iri("C"))],
        tbox_lines=["# comment", BAD_HIERARCHY],
        abox_lines=["", BAD_FACT],
    )


def newest(spark, job: str, table: str):
    return spark.read.parquet(max(glob(f"{job_root(spark, job)}/run-*/{table}")))


@pytest.mark.parametrize(
    "job, with_facts",
    [
        ("build_interval_index", False),
        ("build_closure_index", False),
        ("answer_type_queries_interval", True),
        ("answer_type_queries_closure", True),
    ],
)
def test_malformed_lines_are_quarantined(spark, tables, job, with_facts):
    getattr(plans, job)(spark, tables)
    rows = newest(spark, job, "hierarchy_quarantine").select("src", "line_no", "line").collect()
    assert [tuple(r) for r in rows] == [("tbox/t.nt", 5, BAD_HIERARCHY)]
    if with_facts:
        rows = newest(spark, job, "fact_quarantine").select("src", "line_no", "line").collect()
        assert [tuple(r) for r in rows] == [("abox/2026-10-01/b.nt", 4005, BAD_FACT)]


def test_second_benchmark_builds_again(spark, tables):
    for _ in range(2):
        counts = {r.query_id: (r.n_interval, r.n_closure) for r in plans.run_type_query_benchmark(spark, tables).collect()}
        assert counts == {1: (4002, 4002), 2: (4001, 4001), 3: (1, 1)}
    runs = glob(f"{job_root(spark, 'run_type_query_benchmark')}/run-*")
    assert len(glob(f"{job_root(spark, 'run_type_query_benchmark')}/run-*/closure_index")) == len(runs) >= 2
    steps = [r.step for r in newest(spark, "run_type_query_benchmark", "timings").collect()]
    assert sorted(steps) == ["closure_answers", "closure_build", "interval_answers", "interval_build", "interval_fact_encoding"]


def test_facts_of_a_popular_concept_span_files(spark):
    tables = write_tables(spark, edges=[(iri("A"), iri("B"))], facts=[(f"<urn:i:{n}>", iri("B")) for n in range(2000)])
    # Spark would join partitions as small as these.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        facts = HierarchyRun(spark, tables, "test").encoded_facts
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert facts.select("lo").distinct().count() == 1
    assert facts.select(F.input_file_name()).distinct().count() > 4


def test_type_jobs(spark, tables):
    specific = {tuple(r) for r in plans.most_specific_types(spark, tables).where("instance IN ('<urn:i:1>', '<urn:i:2>')").collect()}
    assert specific == {("<urn:i:1>", iri("C")), ("<urn:i:2>", iri("B"))}
    inferred = {tuple(r) for r in plans.inferred_types(spark, tables).where("instance = '<urn:i:2>'").collect()}
    assert inferred == {("<urn:i:2>", iri("B"), True), ("<urn:i:2>", iri("A"), False)}
    counts = {r.instance: tuple(r)[1:] for r in plans.instance_type_counts(spark, tables).collect()}
    assert counts["<urn:i:1>"] == (3, 3, 3) and counts["<urn:i:2>"] == (2, 1, 2)
    above = {tuple(r) for r in plans.superconcepts_by_closure(spark, tables).collect()}
    assert above == {(2, iri("A")), (3, iri("A")), (3, iri("B"))}
    levels = sorted(tuple(r) for r in plans.hierarchy_profile_by_level(spark, tables).collect())
    assert levels == [(0, 1, 0, 0, 2), (1, 2, 0, 1, 1), (2, 1, 0, 1, 0)]


def test_no_table_stays_cached(spark, tables):
    before = set(spark.sparkContext._jsc.getPersistentRDDs().keySet())
    plans.inferred_types(spark, tables).count()
    plans.subconcepts_by_interval(spark, tables).count()
    assert set(spark.sparkContext._jsc.getPersistentRDDs().keySet()) <= before
