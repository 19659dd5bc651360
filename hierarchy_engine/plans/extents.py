"""Jobs about instances and their types: inferred types, extents and their estimates."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierarchy_engine.operators import inference
from hierarchy_engine.operators.answers import closure_subconcepts, fact_counts_by_concept
from hierarchy_engine.operators.salting import dealt
from hierarchy_engine.plans.context import HierarchyRun
from hierarchy_engine.plans.indexes import _closure
from hierarchy_engine.workspace import materialize


class _TypeRun(HierarchyRun):
    @cached_property
    def asserted(self) -> DataFrame:
        return materialize(inference.asserted_types(dealt(self.facts, self.n_facts, "instance")))

    @cached_property
    def upward(self) -> DataFrame:
        return materialize(inference.ancestors_or_self(_closure(self)))

    @cached_property
    def inferred(self) -> DataFrame:
        return inference.inferred_types(self.asserted, self.upward, self.n_inferred)

    @cached_property
    def n_facts(self) -> int:
        return self.facts.count()

    @cached_property
    def n_inferred(self) -> int:
        return inference.n_inferred(self.asserted, self.upward)


def inferred_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every type of every instance, asserted or inherited from a subconcept."""
    return _TypeRun(spark, tables_dir, "inferred_types").inferred


def most_specific_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instance, the asserted types not implied by another asserted type."""
    run = _TypeRun(spark, tables_dir, "most_specific_types")
    return inference.most_specific_types(run.asserted, _closure(run))


def instance_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instance: fact lines, distinct known asserted types and distinct inferred types."""
    run = _TypeRun(spark, tables_dir, "instance_type_counts")
    # Dealt like the inferred types, so that both lie together.
    lines = dealt(run.facts.select("instance"), run.n_inferred, "instance").groupBy("instance").agg(F.count(F.lit(1)).alias("n_facts"))
    types = run.inferred.groupBy("instance").agg(
        F.count_if("asserted").alias("n_asserted"), F.count(F.lit(1)).alias("n_inferred")
    )
    zero = F.lit(0).cast("long")
    return (
        lines.join(types, "instance", "left")
        .select(
            "instance",
            F.col("n_facts").cast("long"),
            F.coalesce(F.col("n_asserted").cast("long"), zero).alias("n_asserted"),
            F.coalesce(F.col("n_inferred").cast("long"), zero).alias("n_inferred"),
        )
    )


def concept_extent_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per concept: facts and distinct instances under it, subconcepts included.

    Fact counts are pre-aggregated per concept and summed over descendants;
    distinct instances come from the inferred types.
    """
    run = _TypeRun(spark, tables_dir, "concept_extent_sizes")
    per_concept = fact_counts_by_concept(run.facts).withColumnRenamed("concept", "descendant")
    n_facts = run.upward.join(per_concept, "descendant").groupBy(F.col("ancestor").alias("concept")).agg(
        F.sum("n_facts").alias("n_facts")
    )
    n_instances = run.inferred.groupBy("concept").agg(F.count(F.lit(1)).alias("n_instances"))
    zero = F.lit(0).cast("long")
    return (
        run.concepts.join(n_facts, "concept", "left")
        .join(n_instances, "concept", "left")
        .select(
            "concept",
            F.coalesce(F.col("n_facts").cast("long"), zero).alias("n_facts"),
            F.coalesce(F.col("n_instances").cast("long"), zero).alias("n_instances"),
        )
    )


def approx_concept_extent_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct instances under every concept, from mergeable per-concept sketches."""
    run = _TypeRun(spark, tables_dir, "approx_concept_extent_sizes")
    sketches = inference.concept_sketches(run.facts)
    members = run.upward.select(F.col("ancestor").alias("group_concept"), F.col("descendant").alias("concept"))
    estimates = inference.merged_estimates(members, sketches, "group_concept")
    return run.concepts.join(
        estimates.withColumnRenamed("group_concept", "concept"), "concept", "left"
    ).select("concept", F.coalesce(F.col("est_instances"), F.lit(0.0)).alias("est_instances"))


def approx_distinct_instances_per_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct matching instances per resolved workload query.

    Sketches are built once per concept and merged once over the subconcepts of each
    concept asked for, so no fact is joined to the workload and queries share estimates.
    """
    run = _TypeRun(spark, tables_dir, "approx_distinct_instances_per_query")
    sketches = inference.concept_sketches(run.facts)
    members = closure_subconcepts(run.asked, _closure(run))
    estimates = inference.merged_estimates(members, sketches, "query_id")
    found = run.asked.select("query_id").join(estimates, "query_id", "left").select(
        "query_id", F.coalesce(F.col("est_instances"), F.lit(0.0)).alias("est_instances")
    )
    return run.for_every_query(found)
