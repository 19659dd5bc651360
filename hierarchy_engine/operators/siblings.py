"""Sibling concepts that share instances.

Pairs of siblings are formed only where an instance belongs to both, never from
the children of a parent alone. Instances with the same asserted types are
counted together first, so a popular combination costs as much as a rare one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hierarchy_engine.operators.closure import ClosureIndex
from hierarchy_engine.operators.salting import dealt, salted_join
from hierarchy_engine.workspace import materialize, materialize_observed


def type_combinations(typed: DataFrame) -> DataFrame:
    """Distinct sets of types, one row per type: ``(set_id, id, n_instances)``.

    ``typed`` holds distinct ``(instance, id)``. Each set is told by its size and
    two sums of hashes, and its smallest instance lends it its types. Sets get numbers, which
    are compared much faster than the names of instances.
    """
    sums = [F.sum(F.xxhash64("id", F.lit(seed)).cast("decimal(38,0)")).alias(f"_sum_{seed}") for seed in (1, 2)]
    marks = typed.groupBy("instance").agg(F.count(F.lit(1)).alias("_size"), *sums)
    sets = marks.groupBy("_size", "_sum_1", "_sum_2").agg(F.min("instance").alias("instance"), F.count(F.lit(1)).alias("n_instances"))
    # Stored, so that the numbers stay the same whenever they are read.
    sets = materialize(sets.select("instance", "n_instances", F.monotonically_increasing_id().alias("set_id")))
    return materialize(typed.join(sets, "instance").select("set_id", "id", "n_instances"))


def sibling_overlaps(typed: DataFrame, index: ClosureIndex, encoded_edges: DataFrame) -> DataFrame:
    """Siblings with shared instances: ``(id_a, id_b, n_shared)``, ``id_a`` the smaller one.

    Siblings have a direct parent in common, and neither lies below the other.
    ``typed`` holds distinct asserted ``(instance, id)``; instances of
    subconcepts count for all concepts above them.
    """
    members = type_combinations(typed)
    proper = index.pairs.where("ancestor_id <> descendant_id")
    lifted = salted_join(members.withColumnRenamed("id", "descendant_id"), proper, "descendant_id", ["set_id"])
    inferred = materialize(members.unionByName(lifted.select("set_id", F.col("ancestor_id").alias("id"), "n_instances")).distinct())
    parents = encoded_edges.where("parent_id <> child_id").select(F.col("child_id").alias("id"), "parent_id")
    # Most instances lie below the same few top concepts.
    placed = salted_join(inferred, parents, "id", ["set_id"])
    # Most sets hold a single child of a parent. Those rows go before the others are gathered.
    here = Window.partitionBy("set_id", "parent_id")
    several = placed.withColumn("_n", F.count(F.lit(1)).over(here)).where("_n > 1")
    groups = several.groupBy("set_id", "parent_id").agg(F.first("n_instances").alias("n_instances"), F.sort_array(F.collect_list("id")).alias("ids"))
    size = F.size("ids").cast("long")
    groups, seen = materialize_observed(groups, F.sum(size * (size - 1) / 2).alias("pairs"))
    together = (
        dealt(groups, int(seen["pairs"] or 0), ["set_id", "parent_id"])
        .select("parent_id", "n_instances", "ids", F.posexplode("ids").alias("_place", "id_a"))
        .select("parent_id", "n_instances", "id_a", F.explode(F.expr("slice(ids, _place + 2, size(ids))")).alias("id_b"))
    )
    # A set that holds two siblings holds them below each parent they share, so all these parents count the same instances.
    counted = together.groupBy("id_a", "id_b", "parent_id").agg(F.sum("n_instances").alias("n_shared"))
    counted = counted.groupBy("id_a", "id_b").agg(F.max("n_shared").alias("n_shared"))
    below = proper.select(F.least("ancestor_id", "descendant_id").alias("id_a"), F.greatest("ancestor_id", "descendant_id").alias("id_b"))
    return counted.join(below, ["id_a", "id_b"], "left_anti")
