"""Jobs that profile the hierarchy's structure.

Each job takes a SparkSession and the folder holding the source tables, and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierarchy_engine.operators import graph
from hierarchy_engine.plans.context import HierarchyRun


def concepts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every term that is a parent or child of a hierarchy edge."""
    return HierarchyRun(spark, tables_dir, "concepts").concepts


def parent_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct direct parents of each concept that has one."""
    run = HierarchyRun(spark, tables_dir, "parent_counts")
    return graph.parent_counts(run.edges).select("concept", F.col("n_parents").cast("long"))


def multi_parent_concepts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concepts with more than one distinct direct parent."""
    run = HierarchyRun(spark, tables_dir, "multi_parent_concepts")
    return graph.multi_parent_concepts(run.edges).select("concept", F.col("n_parents").cast("long"))


def multi_parent_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parent edge of concepts with several distinct parents."""
    return graph.multi_parent_edges(HierarchyRun(spark, tables_dir, "multi_parent_edges").edges)


def spanning_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One representative edge per child: its smallest parent in binary order."""
    return HierarchyRun(spark, tables_dir, "spanning_forest").forest


def extra_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges outside the spanning forest, followed at query time by the interval strategy."""
    run = HierarchyRun(spark, tables_dir, "extra_edges")
    return graph.extra_edges(run.edges, run.forest)


def extra_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each parent, the children it reaches only through extra edges, sorted."""
    run = HierarchyRun(spark, tables_dir, "extra_children")
    return graph.extra_children(graph.extra_edges(run.edges, run.forest))


def roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concepts without any parent."""
    run = HierarchyRun(spark, tables_dir, "roots")
    return graph.roots(run.edges, run.concepts)


def leaves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concepts without any child."""
    run = HierarchyRun(spark, tables_dir, "leaves")
    return graph.leaves(run.edges, run.concepts)


def leaf_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges ending at a leaf: the leaves with their direct parents."""
    return graph.leaf_edges(HierarchyRun(spark, tables_dir, "leaf_edges").edges)


def parent_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many concepts have each number of distinct direct parents."""
    run = HierarchyRun(spark, tables_dir, "parent_count_histogram")
    return graph.parent_count_histogram(run.edges).select(
        F.col("n_parents").cast("long"), F.col("n_concepts").cast("long")
    )
