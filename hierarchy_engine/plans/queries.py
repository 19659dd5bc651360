"""Jobs that answer ``?x type C`` workloads with the interval and the closure strategy.

Both strategies must give the same rows: a query's answers are all facts
whose concept is the query concept or one of its subconcepts, as a bag. The
interval strategy finds subconcepts through nested ranges plus extra edges;
the closure strategy looks them up among precomputed ancestor pairs.

Queries for the same concept have the same answers. Both strategies find subconcepts
once per distinct concept asked for. Bags of answers repeat these few rows for each
query and join the facts last, so that no answer is moved or stored on the way.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierarchy_engine.operators import answers
from hierarchy_engine.operators import intervals
from hierarchy_engine.operators.encoding import EncodingError
from hierarchy_engine.operators.ranking import global_rank
from hierarchy_engine.plans.context import HierarchyRun
from hierarchy_engine.plans.indexes import _closure
from hierarchy_engine.sources import text_index
from hierarchy_engine.workspace import materialize


def _bounds(run: HierarchyRun) -> DataFrame:
    return intervals.concept_bounds(run.workload, run.interval_index.dictionary)


def _cover(run: HierarchyRun, workload: DataFrame | None = None) -> DataFrame:
    if workload is None:
        return run.asked_cover
    index = run.interval_index
    bounds = intervals.concept_bounds(workload, index.dictionary)
    return intervals.interval_cover(bounds, index.exceptions, index.width, run.bit_lengths)


def _interval_subconcepts(run: HierarchyRun, workload: DataFrame | None = None) -> DataFrame:
    index = run.interval_index
    return intervals.subconcepts_by_interval(_cover(run, workload), index.dictionary, index.width, index.bit_lengths)


def _encoded_facts(run: HierarchyRun) -> DataFrame:
    return run.encoded_facts


def _interval_answers(run: HierarchyRun, subconcepts: DataFrame) -> DataFrame:
    """Bag answers ``(query_id, instance)`` from subconcept ids ``(query_id, lo)``."""
    hot = answers.hot_ids(run.hot_concepts, run.interval_index.dictionary)
    return answers.interval_answers(subconcepts, _encoded_facts(run), hot)


def _closure_subconcepts(run: HierarchyRun, include_self: bool = True, workload: DataFrame | None = None) -> DataFrame:
    return answers.closure_subconcepts(run.asked if workload is None else workload, _closure(run), include_self)


def _closure_answers(run: HierarchyRun, subconcepts: DataFrame) -> DataFrame:
    """Bag answers ``(query_id, instance)`` from subconcept names ``(query_id, concept)``."""
    return answers.fact_answers(subconcepts, run.facts, run.hot_concepts).select("query_id", "instance")


# Interval strategy ------------------------------------------------------------------------------


def concept_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interval of each resolved query's concept."""
    return _bounds(HierarchyRun(spark, tables_dir, "concept_bounds"))


def tree_descendants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each query's concept and its forest descendants, without following extra edges."""
    run = HierarchyRun(spark, tables_dir, "tree_descendants")
    index = run.interval_index
    return intervals.tree_descendants(_bounds(run), index.dictionary, index.width, index.bit_lengths)


def escaping_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extra edges leaving each query's interval, one row per edge."""
    run = HierarchyRun(spark, tables_dir, "escaping_edges")
    index = run.interval_index
    return intervals.escaping_edges(_bounds(run), index.exceptions, index.width, index.bit_lengths)


def interval_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every interval reached from each query by following extra edges, flagged outermost."""
    run = HierarchyRun(spark, tables_dir, "interval_cover")
    return run.for_every_query(_cover(run))


def subconcepts_by_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each query's concept and all subconcepts, found through intervals and extra edges."""
    run = HierarchyRun(spark, tables_dir, "subconcepts_by_interval")
    return run.for_every_query(_interval_subconcepts(run).select("query_id", "concept"))


def encode_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the facts keyed by interval id, next to the dictionary that produced the ids.

    The encoded facts are range-partitioned and sorted by ``lo``, so a range
    filter on ``lo`` skips row groups. They are kept in the index store next
    to a copy of the dictionary, under a key naming both source tables.
    """
    run = HierarchyRun(spark, tables_dir, "encode_facts")
    return run.encoded_facts.select("instance", "lo")


def answer_type_queries_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag answers ``(query_id, instance)`` of every workload query by the interval index."""
    run = HierarchyRun(spark, tables_dir, "answer_type_queries_interval")
    run.quarantine()
    return run.save("answers", _interval_answers(run, run.for_every_query(_interval_subconcepts(run))))


def distinct_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct instances of each query's concept or subconcepts."""
    run = HierarchyRun(spark, tables_dir, "distinct_instances")
    subconcepts = materialize(_interval_subconcepts(run).select("query_id", F.col("query_id").alias("asked"), "lo"))
    hot = answers.hot_ids(run.hot_concepts, run.interval_index.dictionary)
    return answers.distinct_answers(subconcepts.drop("query_id"), run.for_every_query(subconcepts), _encoded_facts(run), hot)


# Closure strategy -------------------------------------------------------------------------------


def answer_type_queries_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag answers ``(query_id, instance)`` of every workload query by the closure index."""
    run = HierarchyRun(spark, tables_dir, "answer_type_queries_closure")
    run.quarantine()
    return run.save("answers", _closure_answers(run, run.for_every_query(_closure_subconcepts(run))))


def strict_subconcepts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each query's proper subconcepts by the closure."""
    run = HierarchyRun(spark, tables_dir, "strict_subconcepts")
    return run.for_every_query(_closure_subconcepts(run, include_self=False))


def subconcepts_by_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each query's concept and all its subconcepts by the closure."""
    run = HierarchyRun(spark, tables_dir, "subconcepts_by_closure")
    return run.for_every_query(_closure_subconcepts(run))


def superconcepts_by_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each query's proper ancestors by the closure."""
    run = HierarchyRun(spark, tables_dir, "superconcepts_by_closure")
    return answers.closure_superconcepts(run.workload, _closure(run))


def inherited_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instances typed with a proper subconcept of each query's concept, as a bag."""
    run = HierarchyRun(spark, tables_dir, "inherited_instances")
    return _closure_answers(run, run.for_every_query(_closure_subconcepts(run, include_self=False)))


def typed_answers_with_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag answers with the fact's concept and whether it differs from the query concept."""
    run = HierarchyRun(spark, tables_dir, "typed_answers_with_source")
    asked = run.asked.select("query_id", "concept", F.lit(False).alias("inherited"))
    members = _closure_subconcepts(run).join(asked, ["query_id", "concept"], "left")
    members = run.for_every_query(members)
    return answers.salted_join(run.facts, members, "concept", ["src", "line_no"], run.hot_concepts).select(
        "query_id",
        "instance",
        F.col("concept").alias("matched_concept"),
        F.coalesce("inherited", F.lit(True)).alias("inherited"),
    )


def instances_of_concept(
    spark: SparkSession, tables_dir: str, concept: str, include_self: bool = True
) -> DataFrame:
    """Bag of instances typed with ``concept`` or a subconcept; fails when ``concept`` is unknown.

    The concept must equal a concept of the hierarchy exactly. Without
    ``include_self`` facts on the concept itself are left out. With the
    interval index, the subconcepts' smallest and largest ``lo`` bound the scan
    of the stored facts, which are sorted by ``lo``. Hierarchies that cannot be interval-encoded use the closure.
    """
    run = HierarchyRun(spark, tables_dir, "instances_of_concept")
    if run.concepts.where(F.col("concept") == F.lit(concept)).isEmpty():
        raise ValueError(f"unknown concept {concept!r}: no hierarchy edge mentions it")
    workload = spark.range(1).select(F.col("id").alias("query_id"), F.lit(concept).alias("concept"))
    try:
        index = run.interval_index
    except EncodingError:
        members = _closure_subconcepts(run, include_self, workload)
        return answers.fact_answers(members, run.facts, run.hot_concepts).select("instance")
    cover = _cover(run, workload)
    members = intervals.subconcepts_by_interval(cover, index.dictionary, index.width, index.bit_lengths)
    if not include_self:
        members = members.where(F.col("concept") != F.lit(concept))
    low, high = members.agg(F.min("lo"), F.max("lo")).first()
    found = run.encoded_facts_table.where((F.col("lo") >= F.lit(low)) & (F.col("lo") < F.lit(high) + 1))
    hot = answers.hot_ids(run.hot_concepts, index.dictionary)
    return answers.salted_join(found.select("lo", "instance"), members.select("lo"), "lo", ["instance"], hot).select("instance")


# Counts and checks ------------------------------------------------------------------------------


def _count_by_query(subconcepts: DataFrame, counts: DataFrame, key: str, out: str) -> DataFrame:
    """Sum pre-aggregated fact counts over each query's subconcepts."""
    return subconcepts.join(counts, key).groupBy("query_id").agg(F.sum("n_facts").alias(out))


def _interval_counts(run: HierarchyRun, workload: DataFrame | None = None) -> DataFrame:
    per_lo = _encoded_facts(run).groupBy("lo").agg(F.count(F.lit(1)).alias("n_facts"))
    return _count_by_query(_interval_subconcepts(run, workload).select("query_id", "lo"), per_lo, "lo", "n_interval")


def _closure_counts(run: HierarchyRun, workload: DataFrame | None = None, include_self: bool = True) -> DataFrame:
    per_concept = answers.fact_counts_by_concept(run.facts)
    subs = _closure_subconcepts(run, include_self, workload)
    return _count_by_query(subs, per_concept, "concept", "n_closure")


def answer_variant_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workload query: answer rows, distinct instances, and rows without the concept itself."""
    run = HierarchyRun(spark, tables_dir, "answer_variant_counts")
    default = _closure_counts(run).withColumnRenamed("n_closure", "n_default")
    inherited = _closure_counts(run, include_self=False).withColumnRenamed("n_closure", "n_inherited")
    pairs = run.facts.select("concept", "instance").distinct()
    distinct = (
        answers.salted_join(
            pairs, _closure_subconcepts(run).select("query_id", "concept"), "concept", ["instance"], run.hot_concepts
        )
        .groupBy("query_id")
        .agg(F.count_distinct("instance").alias("n_distinct"))
    )
    zero = F.lit(0).cast("long")
    counts = run.asked.join(default, "query_id", "left").join(distinct, "query_id", "left").join(inherited, "query_id", "left")
    return (
        run.sources.type_queries.select("query_id", "concept")
        .join(counts.drop("query_id"), "concept", "left")
        .select(
            "query_id",
            F.coalesce(F.col("n_default").cast("long"), zero).alias("n_default"),
            F.coalesce(F.col("n_distinct").cast("long"), zero).alias("n_distinct"),
            F.coalesce(F.col("n_inherited").cast("long"), zero).alias("n_inherited"),
        )
    )


def _timed(timings: list, label: str, fn):
    start = time.perf_counter()
    out = fn()
    timings.append((label, time.perf_counter() - start))
    return out


def _benchmark(run: HierarchyRun, workload: DataFrame, keep_all: DataFrame, write_text: bool) -> DataFrame:
    """Per-query bag counts under both strategies; builds and answers are timed separately.

    What both strategies read (edges, facts, popular concepts) is prepared before the clock starts.
    Everything else is built here, even where an earlier job left it, so first and later runs
    compare. The interval strategy's encoding of the facts is a step of its own.
    """
    _ = run.edges, run.facts, run.hot_concepts
    timings: list = []
    _timed(timings, "interval_build", run.rebuild_interval_index)
    _timed(timings, "closure_build", run.rebuild_closure_index)
    _timed(timings, "interval_fact_encoding", run.reencode_facts)
    interval_index, closure_index = run.interval_index, _closure(run)
    if write_text:
        text_index.write_interval_dictionary(interval_index.dictionary, f"{run.run_dir}/interval_dictionary")
        text_index.write_exception_index(interval_index.exceptions, f"{run.run_dir}/interval_exceptions")
        text_index.write_id_dictionary(closure_index.ids, f"{run.run_dir}/closure_ids")
        text_index.write_closure_triples(closure_index.pairs, f"{run.run_dir}/closure_pairs")
    n_interval = _timed(timings, "interval_answers", lambda: materialize(_interval_counts(run, workload)))
    n_closure = _timed(timings, "closure_answers", lambda: materialize(_closure_counts(run, workload)))
    run.save("timings", run.spark.createDataFrame(timings, "step string, seconds double"))
    zero = F.lit(0).cast("long")
    return (
        keep_all.join(n_interval, "query_id", "left")
        .join(n_closure, "query_id", "left")
        .select(
            "query_id",
            "concept",
            F.coalesce(F.col("n_interval").cast("long"), zero).alias("n_interval"),
            F.coalesce(F.col("n_closure").cast("long"), zero).alias("n_closure"),
        )
    )


def run_type_query_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches per workload query under both strategies, with ``agree`` when they are equal.

    Writes the per-query counts and the timing of each build and answer step.
    """
    run = HierarchyRun(spark, tables_dir, "run_type_query_benchmark")
    counts = _benchmark(run, run.asked, run.asked, write_text=False).drop("query_id")
    zero = F.lit(0).cast("long")
    result = run.sources.type_queries.join(counts, "concept", "left").select(
        "query_id", "concept", *[F.coalesce(c, zero).alias(c) for c in ("n_interval", "n_closure")]
    )
    return run.save("counts", result.withColumn("agree", F.col("n_interval") == F.col("n_closure")))


def strategy_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers whose multiplicity differs between the two strategies (empty when both are right).

    Checksums of all answers of both strategies show which concepts differ; only theirs are compared one by one.
    """
    run = HierarchyRun(spark, tables_dir, "strategy_mismatches")
    by_lo, by_name = materialize(_interval_subconcepts(run)), materialize(_closure_subconcepts(run))
    sums = answers.answer_checksums(_interval_answers(run, by_lo)).join(
        answers.answer_checksums(_closure_answers(run, by_name)).withColumnRenamed("sums", "_sums"), "query_id", "full"
    )
    differing = materialize(sums.where(~F.col("sums").eqNullSafe(F.col("_sums"))).select("query_id"))
    if differing.isEmpty():
        return spark.createDataFrame([], "query_id bigint, instance string, n_interval bigint, n_closure bigint")
    by_interval = _interval_answers(run, by_lo.join(differing, "query_id", "left_semi"))
    by_closure = _closure_answers(run, by_name.join(differing, "query_id", "left_semi"))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    counts = (
        by_interval.select("*", one.alias("_interval"), none.alias("_closure"))
        .unionByName(by_closure.select("*", none.alias("_interval"), one.alias("_closure")))
        .groupBy("query_id", "instance")
        .agg(F.sum("_interval").alias("n_interval"), F.sum("_closure").alias("n_closure"))
    )
    return run.for_every_query(counts.where(F.col("n_interval") != F.col("n_closure")))


# Seeded workloads -------------------------------------------------------------------------------


def draw_workload(all_concepts: DataFrame, n: int = 15, seed: int = 42) -> DataFrame:
    """Draw ``n`` concepts with replacement from the first half of concepts ranked by length and name.

    Draw ``k`` takes the first 8 hex digits of ``md5('<seed>:<k>')`` as an
    unsigned number, modulo half the number of concepts, as a rank.
    """
    spark = all_concepts.sparkSession
    ranked = global_rank(
        all_concepts.select("concept", F.length("concept").alias("_len")), ["_len", "concept"], "pos"
    )
    ranked = materialize(ranked.select("concept", "pos"))
    half = ranked.count() // 2
    if half == 0:
        return spark.createDataFrame([], "query_id bigint, concept string")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")))
    draws = spark.range(n).select(
        F.col("id").alias("query_id"),
        F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(half)).alias("pos"),
    )
    return draws.join(ranked, "pos").select(F.col("query_id").cast("long"), "concept")


def sample_workload(spark: SparkSession, tables_dir: str, n: int = 15, seed: int = 42) -> DataFrame:
    """A reproducible random workload of ``n`` concepts (default 15, seed 42)."""
    return draw_workload(HierarchyRun(spark, tables_dir, "sample_workload").concepts, n, seed)


def sampled_benchmark(spark: SparkSession, tables_dir: str, n: int = 15, seed: int = 42) -> DataFrame:
    """Build both indexes, draw a seeded workload, answer it both ways and count matches per query."""
    run = HierarchyRun(spark, tables_dir, "sampled_benchmark")
    workload = materialize(draw_workload(run.concepts, n, seed))
    return run.save("counts", _benchmark(run, workload, workload, write_text=True))
