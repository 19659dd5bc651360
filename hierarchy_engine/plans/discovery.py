"""Jobs that help users find what to ask for: a catalogue of concepts, related concepts, and records by what they link to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hierarchy_engine.operators import inference, links, similarity
from hierarchy_engine.operators.answers import closure_subconcepts
from hierarchy_engine.operators.closure import descendant_counts
from hierarchy_engine.operators.salting import salted_join
from hierarchy_engine.plans.context import HierarchyRun
from hierarchy_engine.plans.extents import _TypeRun
from hierarchy_engine.plans.indexes import _closure
from hierarchy_engine.sources.triples import literals, statements
from hierarchy_engine.workspace import materialize

LABEL = "<http://vocab.example.org/schema#label>"
COMMENT = "<http://vocab.example.org/schema#comment>"


def _instance_counts(run: _TypeRun) -> DataFrame:
    """Distinct instances under each concept that has any: ``(concept, n_instances)``."""
    return run.inferred.groupBy("concept").agg(F.count(F.lit(1)).alias("n_instances"))


def answer_link_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link to an instance of a query's concept or its subconcepts: ``(query_id, source, predicate, target)``.

    Few statements are links, so they are found first. Queries are then answered
    for the records that links lead to, not for all instances.
    """
    run = HierarchyRun(spark, tables_dir, "answer_link_queries")
    records = run.facts.select(F.col("instance").alias("record")).distinct()
    records = records.join(run.concepts.select(F.col("concept").alias("record")), "record", "left_anti")
    found = materialize(links.record_links(statements(run.sources.abox_lines), records))
    targets = found.select(F.col("object").alias("instance")).distinct()
    typed = materialize(inference.asserted_types(run.facts).join(targets, "instance", "left_semi"))
    subconcepts = closure_subconcepts(run.workload, _closure(run))
    answers = materialize(salted_join(typed, subconcepts, "concept", ["instance"]).select("query_id", F.col("instance").alias("object")).distinct())
    # Many links can lead to one record.
    return salted_join(found, answers, "object", ["subject", "predicate"]).select(
        "query_id", F.col("subject").alias("source"), "predicate", F.col("object").alias("target")
    )


def concept_catalogue(spark: SparkSession, tables_dir: str, label: str = LABEL, comment: str = COMMENT) -> DataFrame:
    """Every concept with its labels, comments, parents, number of children and number of instances.

    ``label`` and ``comment`` are the predicates of the literals to list. Literals
    stay as written, with quotes and language tag. The catalogue is written as a table of the run.
    """
    run = _TypeRun(spark, tables_dir, "concept_catalogue")

    def listed(value: Column) -> Column:
        return F.sort_array(F.collect_set(value))

    said = literals(run.sources.tbox_lines).where(F.col("predicate").isin(label, comment))
    texts = said.groupBy(F.col("subject").alias("concept")).agg(
        listed(F.when(F.col("predicate") == label, F.col("literal"))).alias("labels"),
        listed(F.when(F.col("predicate") == comment, F.col("literal"))).alias("comments"),
    )
    parents = run.edges.groupBy(F.col("child").alias("concept")).agg(listed(F.col("parent")).alias("parents"))
    children = run.edges.groupBy(F.col("parent").alias("concept")).agg(F.count(F.lit(1)).alias("n_children"))
    catalogue = run.concepts
    for part in (texts, parents, children, _instance_counts(run)):
        catalogue = catalogue.join(part, "concept", "left")
    none = F.array().cast("array<string>")
    return run.save(
        "catalogue",
        catalogue.select(
            "concept",
            *[F.coalesce(c, none).alias(c) for c in ("labels", "comments", "parents")],
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_children", "n_instances")],
        ),
    )


def suggest_related_concepts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten concepts with instances that are most similar to each query's concept, best first."""
    run = _TypeRun(spark, tables_dir, "suggest_related_concepts")
    index = _closure(run)
    sizes = descendant_counts(index).join(index.ids, "concept").join(_instance_counts(run), "concept", "left").select(
        "id", "n_descendants", F.coalesce("n_instances", F.lit(0)).cast("long").alias("n_instances")
    )
    asked = materialize(run.workload.join(index.ids, "concept").select("query_id", F.col("id").alias("source_id")))
    related = similarity.related_concepts(asked.select("source_id").distinct(), index, sizes)
    named = materialize(salted_join(related, index.ids, "id", ["source_id"]))
    return salted_join(asked, named, "source_id", ["query_id"]).select("query_id", F.col("rank").cast("int"), "concept", "similarity", "n_instances")
