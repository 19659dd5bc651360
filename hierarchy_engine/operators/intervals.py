"""Answering subconcept questions with the interval index.

A concept's forest descendants are the dictionary rows whose ``lo`` lies in
its interval. A range join has no equality key, so containment is rewritten as
one: ``x`` lies in the ``b``-bit interval starting at ``lo`` exactly when
``(x >> (W - b)) << (W - b) = lo``. The probed side (dictionary or exceptions)
is expanded once per distinct bit length in play (at most 62), never the facts,
and joined on ``(bits, prefix)``.

Extra edges are followed to a fixpoint: from every interval reached, each
extra edge whose parent lies inside and whose child lies outside adds the
child's interval. The set of reached intervals is the query's cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierarchy_engine.functions import interval_prefix
from hierarchy_engine.operators.iteration import semi_naive
from hierarchy_engine.operators.salting import hot_keys, salted_join
from hierarchy_engine.workspace import materialize

_B = "_bits"
_P = "_prefix"


def resolve_workload(type_queries: DataFrame, all_concepts: DataFrame) -> DataFrame:
    """Queries whose concept is exactly a concept of the hierarchy: ``(query_id, concept)``.

    Null concepts and concepts that differ in any character never resolve.
    """
    return type_queries.join(all_concepts.select("concept"), "concept", "left_semi").select(
        "query_id", "concept"
    )


def bit_lengths(df: DataFrame, column: str = "bits") -> list[int]:
    """The distinct bit lengths of a table of intervals; at most 62 values."""
    return sorted(int(r[0]) for r in df.select(column).distinct().collect() if r[0] is not None)


def _present(probes: DataFrame, lengths: list[int]) -> list[int]:
    """The bit lengths among ``lengths`` that some probe interval has (one small action).

    Expanding the dictionary only by these keeps the expansion proportional to
    the lengths in play rather than all lengths of the hierarchy.
    """
    used = set(bit_lengths(probes, _B))
    return [b for b in lengths if b in used]


def with_prefixes(
    df: DataFrame,
    point: str,
    lengths: list[int],
    width: int,
    up_to: str | None = None,
    strictly_below: bool = False,
) -> DataFrame:
    """One row per ``(row, b)`` for ``b`` in ``lengths``, with ``_prefix`` = ``point`` cut to ``b`` bits.

    ``up_to`` limits ``b`` to the row's own bit length (or below it, with
    ``strictly_below``), since longer intervals cannot contain the point's owner.
    """
    if not lengths:
        return df.select("*", F.lit(None).cast("int").alias(_B), F.lit(None).cast("long").alias(_P)).where(
            F.lit(False)
        )
    candidates = F.array(*[F.lit(b) for b in lengths])
    if up_to is not None:
        limit = F.col(up_to)
        candidates = F.filter(candidates, (lambda b: b < limit) if strictly_below else (lambda b: b <= limit))
    expanded = df.select("*", F.explode(candidates).alias(_B))
    return expanded.withColumn(_P, interval_prefix(F.col(point), F.col(_B), F.lit(width)))


def concept_bounds(workload: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The interval of each resolved query's concept: ``(query_id, lo, hi, bits)``."""
    return workload.join(dictionary, "concept").select("query_id", "lo", "hi", "bits")


def tree_descendants(bounds: DataFrame, dictionary: DataFrame, width: int, lengths: list[int]) -> DataFrame:
    """Concepts inside each query's own interval, itself included: ``(query_id, concept)``.

    ``lengths`` are the dictionary's distinct bit lengths.
    """
    probes = materialize(bounds.select("query_id", F.col("bits").alias(_B), F.col("lo").alias(_P)))
    lengths = _present(probes, lengths)
    members = with_prefixes(dictionary.select("concept", "lo", "bits"), "lo", lengths, width, up_to="bits")
    return salted_join(members, probes, [_B, _P], ["concept"]).select("query_id", "concept")


def escaping_edges(bounds: DataFrame, exceptions: DataFrame, width: int, lengths: list[int]) -> DataFrame:
    """Extra edges leaving each query's interval: ``(query_id, child_lo, child_bits)``, one row per edge."""
    probes = bounds.select("query_id", F.col("bits").alias(_B), F.col("lo").alias(_P), "hi")
    edges = with_prefixes(exceptions, "parent_lo", lengths, width)
    return (
        salted_join(edges, probes, [_B, _P], ["child_lo"])
        .where((F.col("child_lo") < F.col(_P)) | (F.col("child_lo") >= F.col("hi")))
        .select("query_id", "child_lo", "child_bits")
    )


def interval_cover(
    bounds: DataFrame, exceptions: DataFrame, width: int, lengths: list[int]
) -> DataFrame:
    """Every interval reached from each query's interval: ``(query_id, lo, hi, bits, outermost)``.

    ``lengths`` are the dictionary's distinct bit lengths. ``outermost`` is true
    when no other interval of the same cover contains the interval.
    """
    routes = materialize(with_prefixes(exceptions, "parent_lo", lengths, width))
    hot = hot_keys(routes, [_B, _P])
    seed = bounds.select("query_id", "lo", "hi", "bits").dropDuplicates(["query_id", "lo"])

    def follow(delta: DataFrame, _known: DataFrame) -> DataFrame:
        reached = delta.select("query_id", F.col("bits").alias(_B), F.col("lo").alias(_P), F.col("hi").alias("_hi"))
        leaving = (F.col("child_lo") < F.col(_P)) | (F.col("child_lo") >= F.col("_hi"))
        return (
            salted_join(routes, reached, [_B, _P], ["child_lo"], hot)
            .where(leaving)
            .select(
                "query_id",
                F.col("child_lo").alias("lo"),
                F.col("child_hi").alias("hi"),
                F.col("child_bits").alias("bits"),
            )
        )

    cover = semi_naive(seed, follow, ["query_id", "lo"]).union()
    enclosing = with_prefixes(cover.select("query_id", "lo", "bits"), "lo", lengths, width, "bits", True)
    present = cover.select("query_id", F.col("bits").alias(_B), F.col("lo").alias(_P))
    nested = (
        enclosing.join(present, ["query_id", _B, _P], "left_semi")
        .select("query_id", "lo")
        .distinct()
        .withColumn("_nested", F.lit(True))
    )
    return cover.join(nested, ["query_id", "lo"], "left").select(
        "query_id", "lo", "hi", "bits", F.col("_nested").isNull().alias("outermost")
    )


def subconcepts_by_interval(cover: DataFrame, dictionary: DataFrame, width: int, lengths: list[int]) -> DataFrame:
    """Each query's concept and all subconcepts: ``(query_id, concept, lo)``, each concept once.

    Only outermost cover intervals are expanded; they are pairwise disjoint,
    so no concept is produced twice for one query.
    """
    outer = materialize(cover.where(F.col("outermost")).select("query_id", F.col("bits").alias(_B), F.col("lo").alias(_P)))
    lengths = _present(outer, lengths)
    members = with_prefixes(dictionary.select("concept", "lo", "bits"), "lo", lengths, width, up_to="bits")
    return salted_join(members, outer, [_B, _P], ["concept"]).select("query_id", "concept", "lo")
