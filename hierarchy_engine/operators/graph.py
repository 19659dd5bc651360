"""Structure of the hierarchy graph: concepts, parents, the spanning forest and its leftovers.

Edges are distinct ``(parent, child)`` rows. Terms compare as raw strings in
binary (code point) order, which is Spark's native string order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def concepts(edges: DataFrame) -> DataFrame:
    """Every term that is a parent or child of some edge: ``(concept)``."""
    return (
        edges.select(F.explode(F.array(F.col("parent"), F.col("child"))).alias("concept"))
        .distinct()
    )


def parent_counts(edges: DataFrame) -> DataFrame:
    """Distinct direct parents per concept that has a parent: ``(concept, n_parents)``."""
    return edges.groupBy(F.col("child").alias("concept")).agg(
        F.count(F.lit(1)).alias("n_parents")
    )


def multi_parent_concepts(edges: DataFrame) -> DataFrame:
    """Concepts with more than one distinct parent: ``(concept, n_parents)``."""
    return parent_counts(edges).where(F.col("n_parents") > 1)


def multi_parent_edges(edges: DataFrame) -> DataFrame:
    """All parent edges of the concepts that have several parents."""
    multi = multi_parent_concepts(edges).select(F.col("concept").alias("child"))
    return edges.join(multi, "child", "left_semi").select("parent", "child")


def spanning_forest(edges: DataFrame) -> DataFrame:
    """One edge per child, to its representative: the smallest parent in binary order."""
    return edges.groupBy("child").agg(F.min("parent").alias("parent")).select("parent", "child")


def extra_edges(edges: DataFrame, forest: DataFrame | None = None) -> DataFrame:
    """The edges left out of the spanning forest. With the forest they partition the edges."""
    forest = spanning_forest(edges) if forest is None else forest
    representative = forest.select("child", F.col("parent").alias("representative"))
    return (
        edges.join(representative, "child")
        .where(F.col("parent") != F.col("representative"))
        .select("parent", "child")
    )


def extra_children(extra: DataFrame) -> DataFrame:
    """Per parent of an extra edge, its extra-edge children sorted in binary order.

    A parent's list holds one entry per extra edge, and a concept has only a
    handful of parents, so the list is bounded by the parent's fan-out.
    """
    return extra.groupBy("parent").agg(
        F.array_sort(F.collect_set("child")).alias("children")
    )


def roots(edges: DataFrame, all_concepts: DataFrame | None = None) -> DataFrame:
    """Concepts that are never a child."""
    all_concepts = concepts(edges) if all_concepts is None else all_concepts
    children = edges.select(F.col("child").alias("concept")).distinct()
    return all_concepts.join(children, "concept", "left_anti")


def leaves(edges: DataFrame, all_concepts: DataFrame | None = None) -> DataFrame:
    """Concepts that are never a parent."""
    all_concepts = concepts(edges) if all_concepts is None else all_concepts
    parents = edges.select(F.col("parent").alias("concept")).distinct()
    return all_concepts.join(parents, "concept", "left_anti")


def leaf_edges(edges: DataFrame) -> DataFrame:
    """Edges whose child is never a parent: the leaves with their direct parents."""
    parents = edges.select(F.col("parent").alias("child")).distinct()
    return edges.join(parents, "child", "left_anti").select("parent", "child")


def parent_count_histogram(edges: DataFrame) -> DataFrame:
    """How many concepts have each number of distinct parents: ``(n_parents, n_concepts)``."""
    return parent_counts(edges).groupBy("n_parents").agg(
        F.count(F.lit(1)).alias("n_concepts")
    )
