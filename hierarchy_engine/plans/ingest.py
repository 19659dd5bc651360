"""Jobs that read the raw source lines, store edges and facts, and report data problems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierarchy_engine.plans.context import HierarchyRun
from hierarchy_engine.sources.triples import hierarchy_edges, malformed_lines as malformed_rows
from hierarchy_engine.sources.triples import quarantined_lines


def ingest_tbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse hierarchy lines into distinct edges with line counts; quarantine bad lines.

    Writes ``edges`` and ``quarantine`` tables and returns the stored edges
    ``(parent, child, n_lines)``.
    """
    run = HierarchyRun(spark, tables_dir, "ingest_tbox")
    run.save("quarantine", quarantined_lines(run.hierarchy_lines))
    return run.save("edges", hierarchy_edges(run.hierarchy_lines))


def ingest_abox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse fact lines into the fact bag; quarantine bad lines.

    Lines delivered twice byte for byte count once; every other repeat is its
    own fact. Writes ``facts`` and ``quarantine`` tables and returns the facts
    ``(src, line_no, instance, concept, loaded_at)``.
    """
    run = HierarchyRun(spark, tables_dir, "ingest_abox")
    run.save("quarantine", quarantined_lines(run.fact_lines))
    return run.save("facts", run.facts)


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-triple line of both inputs, with ``kind`` blank, comment or malformed."""
    run = HierarchyRun(spark, tables_dir, "malformed_lines")
    return malformed_rows(run.sources.tbox_lines, run.sources.abox_lines)


def duplicate_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges stated on more than one distinct source line."""
    run = HierarchyRun(spark, tables_dir, "duplicate_edges")
    return hierarchy_edges(run.hierarchy_lines).where(F.col("n_lines") > 1).select(
        "parent", "child", F.col("n_lines").cast("long")
    )


def duplicate_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts on two or more kept lines, with the number of lines and of files."""
    run = HierarchyRun(spark, tables_dir, "duplicate_facts")
    return (
        run.facts.groupBy("instance", "concept")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("src").alias("n_files"))
        .where(F.col("n_lines") > 1)
        .select("instance", "concept", F.col("n_lines").cast("long"), F.col("n_files").cast("long"))
    )


def _fact_concept_counts(run: HierarchyRun) -> DataFrame:
    return run.facts.groupBy("concept").agg(
        F.count(F.lit(1)).alias("n_facts"), F.count_distinct("instance").alias("n_instances")
    )


def unknown_concept_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact concepts that no hierarchy edge mentions; their facts never match a query."""
    run = HierarchyRun(spark, tables_dir, "unknown_concept_facts")
    return _fact_concept_counts(run).join(run.concepts, "concept", "left_anti")


def direct_fact_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts and distinct instances asserted directly on each fact concept, flagged known."""
    run = HierarchyRun(spark, tables_dir, "direct_fact_counts")
    flagged = run.concepts.select("concept", F.lit(True).alias("_known"))
    return _fact_concept_counts(run).join(flagged, "concept", "left").select(
        "concept",
        F.col("n_facts").cast("long"),
        F.col("n_instances").cast("long"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
    )


def unresolved_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workload queries whose concept is null or not exactly a concept of the hierarchy."""
    run = HierarchyRun(spark, tables_dir, "unresolved_queries")
    queries = run.sources.type_queries
    return queries.join(run.concepts, "concept", "left_anti").select(
        "query_id",
        "concept",
        F.when(F.col("concept").isNull(), F.lit("null")).otherwise(F.lit("unknown")).alias("reason"),
    )
