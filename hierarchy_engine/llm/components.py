"""Connected components of a graph whose edges never leave the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierarchy_engine.workspace import materialize, materialize_observed


def _point_to_smallest(edges: DataFrame) -> DataFrame:
    """Link every node's neighbours, and the node itself, to the smallest node among them."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = both.join(smallest, "u")
    return (
        linked.select(F.col("v").alias("u"), F.col("m").alias("v"))
        .union(smallest.select("u", F.col("m").alias("v")))
        .where("u > v")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``u``, ``v``).

    Each round links the neighbours of a node to the smallest of them, which
    flattens the components into stars in about log n rounds. Loops from a node
    to itself and repeated edges do no harm; an empty input gives an empty result.
    """
    current = materialize(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        current, seen = materialize_observed(
            _point_to_smallest(current),
            F.count(F.lit(1)).alias("n"),
            F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("sum"),
        )
        if before in (seen, None) and not seen["n"]:
            break
        if before == seen:
            break
        before = seen
    return current.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component")).union(
        current.select("v", "v").distinct()
    )
