"""Merge concepts on a common cycle, and reduce a hierarchy to the edges it needs.

Concepts that reach each other form a group, named after its smallest member.
Between groups there is no cycle. An edge between groups is redundant if its
child also lies below another of the parent's descendants. Both questions are
answered by joins with the closure pairs that go upwards, so the cost grows with
the ancestors of a concept and not with the width of the hierarchy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierarchy_engine.operators.closure import ClosureIndex
from hierarchy_engine.operators.salting import salted_join
from hierarchy_engine.workspace import materialize


def cycle_groups(index: ClosureIndex) -> DataFrame:
    """The group of every concept that shares a cycle with another one: ``(id, group_id)``, named after the smallest id."""
    # Only concepts that are their own ancestors can share a cycle, which leaves few pairs to compare.
    looped = index.pairs.where("ancestor_id = descendant_id").select(F.col("ancestor_id").alias("id"))
    ends = [looped.withColumnRenamed("id", end) for end in ("ancestor_id", "descendant_id")]
    within = materialize(
        index.pairs.where("ancestor_id <> descendant_id")
        .join(ends[0], "ancestor_id", "left_semi")
        .join(ends[1], "descendant_id", "left_semi")
    )
    back = within.select(F.col("ancestor_id").alias("descendant_id"), F.col("descendant_id").alias("ancestor_id"))
    mutual = within.join(back, ["ancestor_id", "descendant_id"], "left_semi")
    return mutual.groupBy(F.col("descendant_id").alias("id")).agg(
        F.least(F.min("ancestor_id"), F.col("descendant_id")).alias("group_id")
    )


def reduced_edges(index: ClosureIndex, encoded_edges: DataFrame, groups: DataFrame) -> DataFrame:
    """The fewest edges between groups that keep every subclass relation: ``(parent_id, child_id)``.

    ``groups`` comes from :func:`cycle_groups`; every other concept is a group of its own.
    """
    grouped = encoded_edges
    for end in ("parent_id", "child_id"):
        names = groups.select(F.col("id").alias(end), F.col("group_id").alias("_group"))
        grouped = grouped.join(names, end, "left").withColumn(end, F.coalesce("_group", end)).drop("_group")
    links = materialize(grouped.where("parent_id <> child_id").distinct())

    # A path around an edge arrives over another parent of its child.
    several = links.groupBy("child_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("child_id")
    contested = materialize(links.join(several, "child_id", "left_semi"))
    merged = groups.where("id <> group_id").select("id")
    above = index.pairs.where("ancestor_id <> descendant_id")
    for end in ("ancestor_id", "descendant_id"):
        above = above.join(merged.withColumnRenamed("id", end), end, "left_anti")
    # Many of these edges can leave one parent, which may have many ancestors.
    detours = salted_join(
        contested.select(F.col("parent_id").alias("descendant_id"), "child_id"),
        above.select("descendant_id", "ancestor_id"),
        "descendant_id",
        ["child_id"],
    ).select(F.col("ancestor_id").alias("parent_id"), "child_id")
    return links.join(detours, ["parent_id", "child_id"], "left_anti")
