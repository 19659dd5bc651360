"""Closure strategy: dense concept ids and every ancestor-descendant pair.

The closure is computed on BIGINT ids rather than IRIs (which can be kilobytes
long), by semi-naive iteration: each round extends only the pairs found in the
previous round by one edge, and keeps those not seen before. Cycles are
accepted; a concept on a cycle pairs with itself.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hierarchy_engine.operators import graph
from hierarchy_engine.operators.iteration import semi_naive
from hierarchy_engine.operators.ranking import global_rank
from hierarchy_engine.operators.salting import DETECT, hot_keys, salted_join
from hierarchy_engine.workspace import materialize

PAIR_KEY = ["ancestor_id", "descendant_id"]


def concept_ids(all_concepts: DataFrame) -> DataFrame:
    """Dense ids ``0..N-1`` in binary string order: ``(concept, id)``."""
    return global_rank(all_concepts.select("concept"), ["concept"], "id").select(
        "concept", F.col("id").cast("long").alias("id")
    )


def encode_edges(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Replace both ends of each edge by its id: ``(parent_id, child_id)``."""
    parent = ids.select(F.col("concept").alias("parent"), F.col("id").alias("parent_id"))
    child = ids.select(F.col("concept").alias("child"), F.col("id").alias("child_id"))
    # A parent can have very many children; a child has few parents.
    return salted_join(edges, parent, "parent", ["child"]).join(child, "child").select("parent_id", "child_id")


def closure_rounds(encoded_edges: DataFrame, state_dir: str | None = None) -> list[DataFrame]:
    """The closure pairs by round: round ``k`` (from 0) holds the pairs whose shortest path has ``k + 1`` edges.

    The edges are stored once, and every round
    joins only the newest pairs to them. With ``state_dir`` each completed
    round is kept there and a restarted job resumes after the last one.
    """
    links = materialize(encoded_edges.select("parent_id", "child_id").distinct())
    wide = hot_keys(links, "parent_id")
    seed = links.select(F.col("parent_id").alias("ancestor_id"), F.col("child_id").alias("descendant_id"))

    def extend(delta: DataFrame, _known: DataFrame) -> DataFrame:
        reached = delta.select("ancestor_id", F.col("descendant_id").alias("parent_id"))
        return salted_join(links, reached, "parent_id", ["child_id"], wide).select("ancestor_id", F.col("child_id").alias("descendant_id"))

    return semi_naive(seed, extend, PAIR_KEY, state_dir=state_dir).rounds


def transitive_closure(encoded_edges: DataFrame, state_dir: str | None = None) -> DataFrame:
    """All distinct ``(ancestor_id, descendant_id)`` joined by a path of one or more edges."""
    return reduce(lambda a, b: a.unionByName(b), closure_rounds(encoded_edges, state_dir))


def closure_growth(rounds: list[DataFrame]) -> DataFrame:
    """Pairs each closure round adds: ``(round, new_pairs, new_self_pairs, total_pairs)``.

    ``round`` is the shortest path length of the pairs it adds (from 1);
    ``new_self_pairs`` counts concepts whose shortest cycle has that length.
    Each round is counted where it is stored; only one row per round meets
    the running total, so the ordered window holds as many rows as the loop
    had rounds.
    """
    tagged = reduce(
        lambda a, b: a.unionByName(b),
        [
            r.select(
                F.lit(k + 1).alias("round"),
                (F.col("ancestor_id") == F.col("descendant_id")).cast("long").alias("_self"),
            )
            for k, r in enumerate(rounds)
        ],
    )
    per_round = tagged.groupBy("round").agg(
        F.count(F.lit(1)).alias("new_pairs"), F.sum("_self").alias("new_self_pairs")
    )
    running = Window.orderBy("round").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_round.select(
        F.col("round").cast("int"),
        F.col("new_pairs").cast("long"),
        F.col("new_self_pairs").cast("long"),
        F.sum("new_pairs").over(running).cast("long").alias("total_pairs"),
    )


@dataclass
class ClosureIndex:
    """Dense ids ``(concept, id)`` and closure pairs ``(ancestor_id, descendant_id)``."""

    ids: DataFrame
    pairs: DataFrame

    def subconcepts(self, workload: DataFrame, include_self: bool = True) -> DataFrame:
        """Each query's concept (unless excluded) and descendants ``(query_id, concept)``."""
        from hierarchy_engine.operators.answers import closure_subconcepts

        return closure_subconcepts(workload, self, include_self)

    def instances(
        self,
        facts: DataFrame,
        workload: DataFrame,
        include_self: bool = True,
        distinct: bool = False,
        hot: DataFrame | None | object = DETECT,
    ) -> DataFrame:
        """Answers ``(query_id, instance)`` over facts ``(src, line_no, instance, concept)``: a bag, or a set.

        ``hot`` names the popular concepts of ``facts`` where they are known already.
        """
        from hierarchy_engine.operators.answers import fact_answers

        found = fact_answers(self.subconcepts(workload, include_self), facts, hot).select("query_id", "instance")
        return found.distinct() if distinct else found


def build_closure_index(edges: DataFrame, state_dir: str | None = None) -> ClosureIndex:
    """Ids and closure pairs for distinct ``(parent, child)`` edges."""
    ids = materialize(concept_ids(graph.concepts(edges)))
    pairs = transitive_closure(encode_edges(edges, ids), state_dir=state_dir)
    return ClosureIndex(ids=ids, pairs=pairs)


def decode_pairs(index: ClosureIndex) -> DataFrame:
    """Closure pairs as names: ``(ancestor, descendant)``."""
    anc = index.ids.select(F.col("id").alias("ancestor_id"), F.col("concept").alias("ancestor"))
    desc = index.ids.select(F.col("id").alias("descendant_id"), F.col("concept").alias("descendant"))
    return index.pairs.join(anc, "ancestor_id").join(desc, "descendant_id").select("ancestor", "descendant")


def cyclic_concepts(index: ClosureIndex) -> DataFrame:
    """Concepts that are their own ancestor: ``(concept)``."""
    selfish = index.pairs.where(F.col("ancestor_id") == F.col("descendant_id")).select(
        F.col("ancestor_id").alias("id")
    )
    return index.ids.join(selfish, "id", "left_semi").select("concept")


def descendant_counts(index: ClosureIndex) -> DataFrame:
    """Distinct proper descendants and ancestors per concept: ``(concept, n_descendants, n_ancestors)``."""
    proper = index.pairs.where(F.col("ancestor_id") != F.col("descendant_id"))
    below = proper.groupBy(F.col("ancestor_id").alias("id")).agg(F.count(F.lit(1)).alias("n_descendants"))
    above = proper.groupBy(F.col("descendant_id").alias("id")).agg(F.count(F.lit(1)).alias("n_ancestors"))
    return (
        index.ids.join(below, "id", "left")
        .join(above, "id", "left")
        .select(
            "concept",
            F.coalesce(F.col("n_descendants"), F.lit(0)).cast("long").alias("n_descendants"),
            F.coalesce(F.col("n_ancestors"), F.lit(0)).cast("long").alias("n_ancestors"),
        )
    )
