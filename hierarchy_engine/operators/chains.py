"""Shortest chains of subclass edges from many concepts at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierarchy_engine.operators.iteration import semi_naive
from hierarchy_engine.operators.salting import hot_keys, salted_join
from hierarchy_engine.workspace import materialize


def shortest_chains(sources: DataFrame, encoded_edges: DataFrame) -> DataFrame:
    """A shortest chain from each source to every concept below it: ``(source_id, concept_id, distance, path)``.

    ``sources`` are distinct ``(source_id)``; ``encoded_edges`` are ``(parent_id,
    child_id)``. ``path`` holds the ids from the source to the concept, both
    included; the source itself has distance 0, also on a cycle. Each round goes one edge further from the
    concepts reached last and keeps the first chain found, which is a shortest one.
    """
    links = materialize(encoded_edges.select("parent_id", "child_id").distinct())
    # A parent with many children is met by every source above it.
    hot = hot_keys(links, "parent_id")
    seed = sources.select("source_id", F.col("source_id").alias("concept_id"), F.array("source_id").alias("path"))

    def extend(newest: DataFrame, _known: DataFrame) -> DataFrame:
        ends = newest.select("source_id", F.col("concept_id").alias("parent_id"), "path")
        longer = salted_join(links, ends, "parent_id", ["child_id"], hot)
        return longer.select("source_id", F.col("child_id").alias("concept_id"), F.concat("path", F.array("child_id")).alias("path"))

    rounds = semi_naive(seed, extend, ["source_id", "concept_id"]).rounds
    found = [r.select("source_id", "concept_id", F.lit(k).alias("distance"), "path") for k, r in enumerate(rounds)]
    return reduce(lambda a, b: a.unionByName(b), found)


def named_chains(chains: DataFrame, ids: DataFrame) -> DataFrame:
    """``chains`` with the concepts' names in ``path`` instead of their ids."""
    key = ["source_id", "concept_id", "distance"]
    steps = chains.select(*key, F.posexplode("path").alias("place", "id"))
    # The source is on all of its chains, so its name is needed most often.
    named = salted_join(steps, ids, "id", ["source_id", "concept_id"])
    path = F.transform(F.sort_array(F.collect_list(F.struct("place", "concept"))), lambda step: step["concept"])
    return named.groupBy(*key).agg(path.alias("path"))
