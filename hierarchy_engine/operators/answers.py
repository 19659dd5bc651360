"""Instance retrieval: joining subconcept sets to the fact bag.

One concept may carry a large share of all facts, so these joins split popular concepts.
Many queries may ask for one concept: what it needs is found once and then handed to each of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierarchy_engine.operators.closure import ClosureIndex
from hierarchy_engine.operators.salting import DETECT, N_SALT, dealt, n_joined, salted_join
from hierarchy_engine.workspace import materialize


def asked_concepts(workload: DataFrame) -> DataFrame:
    """Each concept of a workload once, with a number of its own as ``query_id``: ``(query_id, concept)``.

    The number holds only in the stored result, so store the table once and use it throughout.
    """
    return workload.select("concept").distinct().select(F.monotonically_increasing_id().alias("query_id"), "concept")


def for_every_query(found: DataFrame, asked: DataFrame, workload: DataFrame) -> DataFrame:
    """Rows found for the stored ``asked`` concepts, repeated for every query of ``workload`` with that concept.

    The table of queries is stored, so that Spark knows its size and leaves ``found`` where it lies if it is small.
    """
    askers = asked.withColumnRenamed("query_id", "_asked").join(workload, "concept").select("_asked", "query_id")
    rest = [c for c in found.columns if c != "query_id"]
    return found.withColumnRenamed("query_id", "_asked").join(materialize(askers), "_asked").select("query_id", *rest)


def encode_facts(facts: DataFrame, dictionary: DataFrame, hot: DataFrame | None | object = DETECT) -> DataFrame:
    """Facts with the concept replaced by its interval id: ``(instance, lo, src, line_no)``.

    Facts on concepts outside the dictionary are dropped; repeats stay.
    """
    ids = dictionary.select("concept", "lo")
    return salted_join(
        facts.select("src", "line_no", "instance", "concept"), ids, "concept", ["src", "line_no"], hot
    ).select("instance", "lo", "src", "line_no")


def hot_ids(hot: DataFrame | None, dictionary: DataFrame) -> DataFrame | None:
    """Hot fact concepts keyed by interval id instead of name."""
    if hot is None:
        return None
    return hot.join(dictionary.select("concept", "lo"), "concept").select("lo", N_SALT)


def interval_answers(
    subconcepts: DataFrame, encoded_facts: DataFrame, hot: DataFrame | None | object = DETECT
) -> DataFrame:
    """Bag answers ``(query_id, instance)`` from per-query subconcept ids ``(query_id, lo)``."""
    return salted_join(
        encoded_facts.select("lo", "instance", "src", "line_no"),
        subconcepts.select("query_id", "lo"),
        "lo",
        ["src", "line_no"],
        hot,
    ).select("query_id", "instance")


def distinct_answers(
    subconcepts: DataFrame, members: DataFrame, encoded_facts: DataFrame, hot: DataFrame | None | object = DETECT
) -> DataFrame:
    """Distinct answers ``(query_id, instance)``, with no answer shuffled once it is repeated for its queries.

    ``subconcepts`` holds ``(asked, lo)`` once per concept asked for, and ``members`` the same rows as
    ``(query_id, asked, lo)`` for every query. An instance can have several types below one asked concept. The
    smallest of them answers for it, so each type of an instance keeps the asked concepts that it answers for.
    """
    facts = encoded_facts.select("lo", "instance", "src", "line_no")
    above = materialize(subconcepts.groupBy("lo").agg(F.collect_set("asked").alias("asked")))
    typed = salted_join(facts, above, "lo", ["src", "line_no"], hot).select("instance", "lo", "asked")
    answering = (
        dealt(typed, n_joined(facts, subconcepts, "lo"), "instance", always=True)
        .select("instance", "lo", F.explode("asked").alias("asked"))
        .groupBy("instance", "asked")
        .agg(F.min("lo").alias("lo"))
        .groupBy("instance", "lo")
        .agg(F.collect_list("asked").alias("_answered"))
    )
    return (
        salted_join(answering, members, "lo", ["instance"], hot)
        .where(F.array_contains("_answered", F.col("asked")))
        .select("query_id", "instance")
    )


def facts_near(encoded_facts: DataFrame, members: DataFrame, width: int, range_bits: int = 6) -> DataFrame:
    """The encoded facts in the ranges of ``lo`` that hold the ids ``lo`` of ``members``.

    The ids' space of ``width`` bits is cut into ``2 ** range_bits`` equal parts, and each part's
    smallest and largest id in ``members`` bound one range. A scan of facts sorted by ``lo`` skips
    the rest. Facts between two ids of a part stay, so a join has to follow.
    """
    part = F.shiftright("lo", max(width - range_bits, 0))
    spans = members.groupBy(part.alias("_part")).agg(F.min("lo").alias("low"), F.max("lo").alias("high")).collect()
    wanted = [F.col("lo").between(span.low, span.high) for span in spans]
    return encoded_facts.where(reduce(lambda left, right: left | right, wanted, F.lit(False)))


def closure_subconcepts(workload: DataFrame, index: ClosureIndex, include_self: bool = True) -> DataFrame:
    """Each query's concept and its descendants by the closure: ``(query_id, concept)``.

    Without ``include_self`` the query concept is left out even when a cycle
    makes it its own descendant.
    """
    asked = workload.join(index.ids, "concept").select("query_id", F.col("id").alias("ancestor_id"))
    below = (
        salted_join(index.pairs, asked, "ancestor_id", ["descendant_id"])
        .where(F.col("descendant_id") != F.col("ancestor_id"))
        .select("query_id", F.col("descendant_id").alias("id"))
    )
    if include_self:
        below = below.unionByName(asked.select("query_id", F.col("ancestor_id").alias("id")))
    return below.join(index.ids, "id").select("query_id", "concept")


def closure_superconcepts(workload: DataFrame, index: ClosureIndex) -> DataFrame:
    """Each query's proper ancestors by the closure: ``(query_id, concept)``."""
    asked = workload.join(index.ids, "concept").select("query_id", F.col("id").alias("descendant_id"))
    above = (
        asked.join(index.pairs, "descendant_id")
        .where(F.col("descendant_id") != F.col("ancestor_id"))
        .select("query_id", F.col("ancestor_id").alias("id"))
    )
    return salted_join(above, index.ids, "id", ["query_id"]).select("query_id", "concept")


def fact_answers(subconcepts: DataFrame, facts: DataFrame, hot: DataFrame | None | object = DETECT) -> DataFrame:
    """Bag answers with their source: ``(query_id, instance, concept)`` for facts on a subconcept."""
    return salted_join(
        facts.select("concept", "instance", "src", "line_no"),
        subconcepts.select("query_id", "concept"),
        "concept",
        ["src", "line_no"],
        hot,
    ).select("query_id", "instance", "concept")


def answer_checksums(found: DataFrame) -> DataFrame:
    """Rows and checksums of each query's bag of instances, the same in whatever order they come: ``(query_id, sums)``.

    The checksums are sums of two independent 64-bit hashes by halves, so that they do not overflow.
    """
    hashes = [F.xxhash64(F.lit(seed), F.col("instance")) for seed in (1, 2)]
    halves = [half for h in hashes for half in (F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
    return found.groupBy("query_id").agg(F.array(F.count(F.lit(1)), *[F.sum(half) for half in halves]).alias("sums"))


def fact_counts_by_concept(facts: DataFrame) -> DataFrame:
    """Facts per concept, pre-aggregated map-side: ``(concept, n_facts)``."""
    return facts.groupBy("concept").agg(F.count(F.lit(1)).alias("n_facts"))
