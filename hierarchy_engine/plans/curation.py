"""Jobs for those who maintain a hierarchy: what to simplify, repair, review and explain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierarchy_engine.operators import chains, condensation, inference, links, siblings, spelling
from hierarchy_engine.operators.answers import fact_counts_by_concept
from hierarchy_engine.operators.closure import encode_edges
from hierarchy_engine.operators.salting import salted_join
from hierarchy_engine.plans.context import HierarchyRun
from hierarchy_engine.plans.indexes import _closure
from hierarchy_engine.sources.triples import statements
from hierarchy_engine.workspace import materialize


def _named(pairs: DataFrame, ids: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``pairs`` with concept names in place of ids; ``columns`` maps id columns to the names' columns."""
    for column, name in columns.items():
        names = ids.select(F.col("id").alias(column), F.col("concept").alias(name))
        # A top concept can be at one end of many pairs.
        pairs = salted_join(pairs, names, column, [c for c in columns if c != column])
    return pairs.drop(*columns)


def simplify_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest ``(parent, child)`` edges that keep every subclass relation, without cycles.

    Concepts that reach each other become one, named after the smallest of them. The
    table ``concept_groups`` of the run maps every concept to its group. An
    interval index can be built from the result even if the hierarchy has cycles.
    """
    run = HierarchyRun(spark, tables_dir, "simplify_hierarchy")
    index = _closure(run)
    groups = materialize(condensation.cycle_groups(index))
    names = index.ids.select(F.col("id").alias("group_id"), F.col("concept").alias("_named"))
    merged = groups.join(names, "group_id").select("id", F.col("_named").alias("group"))
    run.save("concept_groups", index.ids.join(merged, "id", "left").select("concept", F.coalesce("group", "concept").alias("group")))
    edges = condensation.reduced_edges(index, encode_edges(run.edges, index.ids), groups)
    return run.save("edges", _named(edges, index.ids, {"parent_id": "parent", "child_id": "child"}).select("parent", "child"))


def explain_type_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per query and matched concept: its facts, and a shortest chain of subclass edges from the query's concept to it."""
    run = HierarchyRun(spark, tables_dir, "explain_type_answers")
    index = _closure(run)
    asked = materialize(run.workload.join(index.ids, "concept").select("query_id", F.col("id").alias("source_id")))
    found = chains.shortest_chains(asked.select("source_id").distinct(), encode_edges(run.edges, index.ids))
    matched = fact_counts_by_concept(run.facts).join(index.ids, "concept").select(F.col("id").alias("concept_id"), "concept", "n_facts")
    answered = materialize(found.join(matched.select("concept_id"), "concept_id", "left_semi"))
    named = materialize(chains.named_chains(answered, index.ids).join(matched, "concept_id"))
    return salted_join(named, asked, "source_id", ["concept_id"]).select(
        "query_id", F.col("concept").alias("matched_concept"), F.col("n_facts").cast("long"), F.col("distance").cast("int"), "path"
    )


def sibling_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Siblings that share instances although a hierarchy usually keeps siblings apart, with the number they share."""
    run = HierarchyRun(spark, tables_dir, "sibling_overlaps")
    index = _closure(run)
    asserted = inference.asserted_types(run.facts)
    typed = materialize(salted_join(asserted, index.ids, "concept", ["instance"]).select("instance", "id"))
    found = materialize(siblings.sibling_overlaps(typed, index, encode_edges(run.edges, index.ids)))
    # Ids follow the order of the names, so the smaller id has the smaller name.
    return _named(found, index.ids, {"id_a": "concept_a", "id_b": "concept_b"}).select(
        "concept_a", "concept_b", F.col("n_shared").cast("long")
    )


def summarise_links_by_concept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How records link to each other: links per concept of the source, predicate and concept of the target.

    A record's concepts are its most specific types. Statements about a type
    aren't links, and neither are those whose object is no record or a concept.
    """
    run = HierarchyRun(spark, tables_dir, "summarise_links_by_concept")
    asserted = materialize(inference.asserted_types(run.facts))
    types = materialize(inference.most_specific_types(asserted, _closure(run)))
    records = types.select(F.col("instance").alias("record")).distinct()
    records = records.join(run.concepts.select(F.col("concept").alias("record")), "record", "left_anti")
    found = materialize(links.record_links(statements(run.sources.abox_lines), records))
    return links.link_summary(found, types).select(
        "source_concept", "predicate", "target_concept", F.col("n_links").cast("long")
    )


def repair_unknown_concepts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concepts that unknown terms of facts and queries may stand for, with the facts and queries a repair wins back."""
    run = HierarchyRun(spark, tables_dir, "repair_unknown_concepts")
    facts = fact_counts_by_concept(run.facts).select(F.col("concept").alias("term"), "n_facts", F.lit(0).alias("n_queries"))
    asked = run.sources.type_queries.where("concept IS NOT NULL").groupBy(F.col("concept").alias("term"))
    queries = asked.agg(F.count(F.lit(1)).alias("n_queries")).select("term", F.lit(0).alias("n_facts"), "n_queries")
    terms = facts.unionByName(queries).groupBy("term").agg(F.sum("n_facts").alias("n_facts"), F.sum("n_queries").alias("n_queries"))
    return spelling.repair_candidates(terms, run.concepts).select(
        "term", "concept", *[F.col(c).cast("long") for c in ("n_candidates", "n_facts", "n_queries")]
    )
