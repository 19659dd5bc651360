"""Interval encoding of a hierarchy with multiple inheritance.

Each concept keeps one representative parent (the smallest in binary order);
the spanning forest these edges form is numbered so that every subtree is one
integer range:

1. The ``n`` forest children of a parent, and separately all roots, get the
   local ids ``1..n`` in binary order, in ``bit_length(n)`` bits. Zero is never
   used, so a parent's code differs from its children's.
2. ``code(child) = (code(parent) << local_bits) + local_id`` and
   ``bits(child) = bits(parent) + local_bits``.
3. With ``W = max(bits)``, ``lo = code << (W - bits)`` and
   ``hi = (code + 1) << (W - bits)``. ``[lo, hi)`` holds exactly the concept and
   its forest descendants, so two intervals are nested or disjoint.

Edges outside the forest (extra edges) are kept in an exception index, keyed
by interval ids, and followed at query time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierarchy_engine.functions import MAX_CODE_BITS, aligned_low, bit_length, shift_left
from hierarchy_engine.operators import graph
from hierarchy_engine.operators.ranking import global_rank, rank_within_groups
from hierarchy_engine.operators.salting import DETECT, hot_keys, salted_join
from hierarchy_engine.workspace import materialize, materialize_observed


class EncodingError(ValueError):
    """The hierarchy cannot be interval-encoded; the closure strategy still applies."""


def sibling_codes(forest: DataFrame) -> DataFrame:
    """Local ids of forest children: ``(parent, concept, local_id, local_bits)``.

    Ranks come from a range-partitioned sort, so a parent with a huge fan-out
    is spread over many tasks instead of one window partition.
    """
    ranked = rank_within_groups(
        forest.select("parent", F.col("child").alias("concept")),
        ["parent"],
        ["concept"],
        rank_col="local_id",
        count_col="n_children",
    )
    return ranked.select(
        "parent",
        "concept",
        F.col("local_id").cast("long").alias("local_id"),
        bit_length(F.col("n_children")).alias("local_bits"),
    )


def root_codes(root_concepts: DataFrame) -> DataFrame:
    """Local ids of the roots: ``(concept, local_id, local_bits)``; all share ``local_bits``."""
    ranked, seen = materialize_observed(
        global_rank(root_concepts.select("concept"), ["concept"], "local_id", start=1), F.count(F.lit(1)).alias("n")
    )
    n_roots = int(seen["n"])
    local_bits = max(n_roots, 1).bit_length()
    return ranked.select(
        "concept",
        F.col("local_id").cast("long").alias("local_id"),
        F.lit(local_bits).cast("int").alias("local_bits"),
    )


def forest_depths(root_concepts: DataFrame, forest: DataFrame) -> DataFrame:
    """Depth of every concept reached from a root along forest edges: ``(concept, depth)``.

    Concepts on or below a cycle of representative edges are never reached
    and are absent.
    """
    children = materialize(forest.select("parent", "child"))
    wide = hot_keys(children, "parent")
    level = materialize(root_concepts.select("concept", F.lit(0).alias("depth")))
    levels = [level]
    while True:
        above = level.select(F.col("concept").alias("parent"), F.col("depth").alias("_parent_depth"))
        nxt, seen = materialize_observed(
            salted_join(children, above, "parent", ["child"], wide).select(
                F.col("child").alias("concept"), (F.col("_parent_depth") + 1).alias("depth")
            ),
            F.count(F.lit(1)).alias("n"),
        )
        if not seen["n"]:
            break
        levels.append(nxt)
        level = nxt
    return _union_all(levels)


@dataclass
class PathCodes:
    """Unaligned codes ``(concept, code, bits, depth)`` and the width ``W``."""

    codes: DataFrame
    width: int
    n_encoded: int
    bit_lengths: list[int]


def path_codes(roots: DataFrame, siblings: DataFrame, n_concepts: int | None = None) -> PathCodes:
    """Concatenate local codes from each root downwards, one join per forest level.

    Raises :class:`EncodingError` when a code needs more than 62 bits or when
    ``n_concepts`` is given and some concept is not reached from any root.
    """
    children = materialize(siblings.select("parent", "concept", "local_id", "local_bits"))
    wide = hot_keys(children, "parent")
    metrics = (
        F.count(F.lit(1)).alias("n"),
        F.max("bits").alias("w"),
        F.collect_set("bits").alias("lengths"),
    )
    level, seen = materialize_observed(
        roots.select(
            "concept",
            F.col("local_id").alias("code"),
            F.col("local_bits").alias("bits"),
            F.lit(0).alias("depth"),
        ),
        *metrics,
    )
    n_encoded, width, lengths = int(seen["n"]), int(seen["w"] or 0), set(seen["lengths"] or [])
    levels = [level]
    while seen["n"]:
        if width > MAX_CODE_BITS:
            raise EncodingError(
                f"codes need {width} bits, more than {MAX_CODE_BITS}; use the closure strategy"
            )
        above = level.select(
            F.col("concept").alias("parent"),
            F.col("code").alias("_parent_code"),
            F.col("bits").alias("_parent_bits"),
            F.col("depth").alias("_parent_depth"),
        )
        nxt, seen = materialize_observed(
            salted_join(children, above, "parent", ["concept"], wide).select(
                "concept",
                (shift_left(F.col("_parent_code"), F.col("local_bits")) + F.col("local_id")).alias("code"),
                (F.col("_parent_bits") + F.col("local_bits")).alias("bits"),
                (F.col("_parent_depth") + 1).alias("depth"),
            ),
            *metrics,
        )
        if seen["n"]:
            n_encoded += int(seen["n"])
            width = max(width, int(seen["w"]))
            lengths |= set(seen["lengths"])
            levels.append(nxt)
            level = nxt
    if width > MAX_CODE_BITS:
        raise EncodingError(f"codes need {width} bits, more than {MAX_CODE_BITS}; use the closure strategy")
    if n_concepts is not None and n_encoded < n_concepts:
        raise EncodingError(
            f"{n_concepts - n_encoded} concepts are not reached from any root along "
            "representative edges (a cycle of smallest parents); use the closure strategy"
        )
    return PathCodes(codes=_union_all(levels), width=width, n_encoded=n_encoded, bit_lengths=sorted(lengths))


def interval_dictionary(codes: DataFrame, width: int) -> DataFrame:
    """Left-align codes to ``width`` bits: ``(concept, lo, hi, bits)``."""
    w = F.lit(width).cast("int")
    return codes.select(
        "concept",
        aligned_low(F.col("code"), F.col("bits"), w).alias("lo"),
        aligned_low(F.col("code") + F.lit(1), F.col("bits"), w).alias("hi"),
        F.col("bits").cast("int").alias("bits"),
    )


def exception_index(extra: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Both ends of every extra edge as interval ids: ``(parent_lo, child_lo, child_hi, child_bits)``."""
    parent = dictionary.select(F.col("concept").alias("parent"), F.col("lo").alias("parent_lo"))
    child = dictionary.select(
        F.col("concept").alias("child"),
        F.col("lo").alias("child_lo"),
        F.col("hi").alias("child_hi"),
        F.col("bits").alias("child_bits"),
    )
    return salted_join(extra, parent, "parent", ["child"]).join(child, "child").select(
        "parent_lo", "child_lo", "child_hi", "child_bits"
    )


@dataclass
class IntervalIndex:
    """A built interval index: dictionary, exceptions and width ``W``."""

    dictionary: DataFrame
    exceptions: DataFrame
    width: int
    bit_lengths: list[int]
    codes: DataFrame | None = None

    def subconcepts(self, workload: DataFrame, include_self: bool = True) -> DataFrame:
        """Each query's concept and subconcepts ``(query_id, concept, lo)`` for ``(query_id, concept)`` rows."""
        from hierarchy_engine.operators import intervals

        bounds = intervals.concept_bounds(workload, self.dictionary)
        cover = intervals.interval_cover(bounds, self.exceptions, self.width, self.bit_lengths)
        found = intervals.subconcepts_by_interval(cover, self.dictionary, self.width, self.bit_lengths)
        if include_self:
            return found
        asked = workload.select("query_id", F.col("concept").alias("_asked"))
        return found.join(asked, "query_id").where(F.col("concept") != F.col("_asked")).drop("_asked")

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
        from hierarchy_engine.operators import answers

        encoded = answers.encode_facts(facts, self.dictionary, hot)
        hot = hot if hot is DETECT else answers.hot_ids(hot, self.dictionary)
        found = answers.interval_answers(self.subconcepts(workload, include_self), encoded, hot)
        return found.distinct() if distinct else found


def build_interval_index(
    edges: DataFrame, all_concepts: DataFrame | None = None, forest: DataFrame | None = None
) -> IntervalIndex:
    """Encode distinct ``(parent, child)`` edges; raises :class:`EncodingError` when impossible."""
    all_concepts = materialize(graph.concepts(edges)) if all_concepts is None else all_concepts
    forest = materialize(graph.spanning_forest(edges)) if forest is None else forest
    extra = graph.extra_edges(edges, forest)
    root_concepts = all_concepts.join(forest.select(F.col("child").alias("concept")), "concept", "left_anti")
    encoded = path_codes(root_codes(root_concepts), sibling_codes(forest), all_concepts.count())
    dictionary = materialize(interval_dictionary(encoded.codes, encoded.width))
    exceptions = materialize(exception_index(extra, dictionary))
    return IntervalIndex(
        dictionary=dictionary,
        exceptions=exceptions,
        width=encoded.width,
        bit_lengths=encoded.bit_lengths,
        codes=encoded.codes,
    )


def interval_index_checks(dictionary: DataFrame, all_concepts: DataFrame) -> DataFrame:
    """One-row validation of a dictionary against the hierarchy's concepts.

    ``nested_or_disjoint`` holds when every interval is a dyadic block: its size
    ``hi - lo`` is a power of two and ``lo`` a multiple of it. Dyadic blocks are
    always nested or disjoint, and the test needs no pairing of intervals.
    """
    size = F.col("hi") - F.col("lo")
    dyadic = (
        (size > 0)
        & (F.col("lo") >= 0)
        & ((size.bitwiseAND(size - F.lit(1))) == 0)
        & (F.pmod(F.col("lo"), size) == 0)
    )
    summary = dictionary.agg(
        F.count(F.lit(1)).alias("n_encoded"),
        F.count_distinct("lo").alias("n_ids"),
        F.count_distinct("concept").alias("n_named"),
        F.coalesce(F.min(F.coalesce(dyadic, F.lit(False)).cast("int")), F.lit(1)).alias("all_dyadic"),
        F.max("bits").cast("int").alias("width"),
    )
    n_concepts = all_concepts.agg(F.count(F.lit(1)).alias("n_concepts"))
    one = F.lit(1).alias("_one")
    return (
        n_concepts.select("*", one)
        .join(summary.select("*", one), "_one")
        .select(
            F.col("n_concepts").cast("long"),
            F.col("n_encoded").cast("long"),
            ((F.col("n_ids") == F.col("n_encoded")) & (F.col("n_named") == F.col("n_encoded"))).alias(
                "ids_unique"
            ),
            (F.col("all_dyadic") == 1).alias("nested_or_disjoint"),
            F.col("width"),
            F.coalesce(F.col("width") <= MAX_CODE_BITS, F.lit(True)).alias("fits"),
        )
    )


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
