"""Physical plans: no Python in the hot path and no cartesian products."""

from __future__ import annotations

from hierarchy_engine import plans
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_answer_plans_are_jvm_only(spark):
    tables = f"{data_dir()}/sf0.001"
    for job in (
        plans.answer_type_queries_closure,
        plans.tree_descendants,
        plans.subconcepts_by_interval,
        plans.inferred_types,
        plans.typed_answers_with_source,
    ):
        text = _plan(job(spark, tables))
        assert "CartesianProduct" not in text, job.__name__
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, job.__name__


def test_scan_prunes_columns(spark):
    tables = f"{data_dir()}/sf0.001"
    text = _plan(plans.unresolved_queries(spark, tables))
    assert "submitted_at" not in text


def test_single_concept_ranges_reach_the_scan(spark):
    from hierarchy_engine.plans.context import HierarchyRun

    tables = f"{data_dir()}/sf0.001"
    concept = HierarchyRun(spark, tables, "pick").workload.orderBy("query_id").first()["concept"]
    df = plans.instances_of_concept(spark, tables, concept)
    text = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(lo," in line and "LessThan(lo," in line for line in pushed), text
    assert "ReadSchema: struct<instance:string,lo:bigint>" in text
