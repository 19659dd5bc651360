"""Jobs that build, check, export and reload the interval and closure indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierarchy_engine.indexstore import STORE_FORMAT
from hierarchy_engine.operators import closure as closure_ops
from hierarchy_engine.operators import encoding
from hierarchy_engine.operators import graph
from hierarchy_engine.operators.closure import ClosureIndex
from hierarchy_engine.operators.encoding import EncodingError
from hierarchy_engine.plans.context import HierarchyRun
from hierarchy_engine.sources import text_index
from hierarchy_engine.workspace import job_root


def _closure_state_dir(run: HierarchyRun) -> str:
    """Folder of the closure loop's completed rounds, named after the hierarchy source files."""
    return f"{job_root(run.spark, 'closure_rounds')}/v{STORE_FORMAT}-{run.hierarchy_key}"


def _roots(run: HierarchyRun) -> DataFrame:
    return run.concepts.join(run.forest.select(F.col("child").alias("concept")), "concept", "left_anti")


# Interval index ---------------------------------------------------------------------------------


def sibling_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local ids and bit-field sizes of the forest children of each parent."""
    return encoding.sibling_codes(HierarchyRun(spark, tables_dir, "sibling_codes").forest)


def root_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local ids and the shared bit-field size of the roots."""
    return encoding.root_codes(_roots(HierarchyRun(spark, tables_dir, "root_codes")))


def path_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unaligned code and bit length of every concept; fails like the interval build."""
    run = HierarchyRun(spark, tables_dir, "path_codes")
    built = encoding.path_codes(
        encoding.root_codes(_roots(run)), encoding.sibling_codes(run.forest), run.concepts.count()
    )
    return built.codes.select("concept", F.col("code").cast("long"), F.col("bits").cast("int"))


def build_interval_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the interval index and write its dictionary and exception text files.

    Fails with :class:`EncodingError`, writing nothing, when a concept is not
    reached along representative edges or codes would need more than 62 bits.
    Returns the dictionary ``(concept, lo, hi, bits)``.
    """
    run = HierarchyRun(spark, tables_dir, "build_interval_index")
    index = run.interval_index
    run.quarantine(facts=False)
    text_index.write_interval_dictionary(index.dictionary, f"{run.run_dir}/dictionary")
    text_index.write_exception_index(index.exceptions, f"{run.run_dir}/exceptions")
    return index.dictionary


def exception_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both ends of every extra edge as interval ids."""
    return HierarchyRun(spark, tables_dir, "exception_index").interval_index.exceptions


def interval_index_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row validation of the built interval index."""
    run = HierarchyRun(spark, tables_dir, "interval_index_checks")
    return encoding.interval_index_checks(run.interval_index.dictionary, run.concepts)


def reload_interval_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the interval index as text, rebuild it from the text alone and check it.

    Raises when the exceptions read back differ from the built ones. Returns
    the dictionary read back.
    """
    run = HierarchyRun(spark, tables_dir, "reload_interval_index")
    index = run.interval_index
    dict_path, exc_path = f"{run.run_dir}/dictionary", f"{run.run_dir}/exceptions"
    text_index.write_interval_dictionary(index.dictionary, dict_path)
    text_index.write_exception_index(index.exceptions, exc_path)
    dictionary, width = text_index.read_interval_dictionary(spark, dict_path)
    exceptions = text_index.read_exception_index(spark, exc_path, width)
    _require_same(exceptions, index.exceptions, "exceptions read back")
    return dictionary


def forest_depths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth of each concept reached from a root along forest edges."""
    run = HierarchyRun(spark, tables_dir, "forest_depths")
    return encoding.forest_depths(_roots(run), run.forest).select("concept", F.col("depth").cast("int"))


def forest_unreached_concepts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concepts no root reaches along forest edges; any of them makes the interval build fail."""
    run = HierarchyRun(spark, tables_dir, "forest_unreached_concepts")
    depths = encoding.forest_depths(_roots(run), run.forest)
    return run.concepts.join(depths.select("concept"), "concept", "left_anti")


def hierarchy_profile_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per forest depth: concepts, multi-parent concepts, leaves and the widest fan-out."""
    run = HierarchyRun(spark, tables_dir, "hierarchy_profile_by_level")
    depths = encoding.forest_depths(_roots(run), run.forest)
    multi = graph.multi_parent_concepts(run.edges).select("concept", F.lit(1).alias("_multi"))
    leaf = graph.leaves(run.edges, run.concepts).select("concept", F.lit(1).alias("_leaf"))
    fanout = run.forest.groupBy(F.col("parent").alias("concept")).agg(F.count(F.lit(1)).alias("_fanout"))
    per_concept = (
        depths.join(multi, "concept", "left").join(leaf, "concept", "left").join(fanout, "concept", "left")
    )
    return per_concept.groupBy("depth").agg(
        F.count(F.lit(1)).cast("long").alias("n_concepts"),
        F.count("_multi").cast("long").alias("n_multi_parent"),
        F.count("_leaf").cast("long").alias("n_leaves"),
        F.coalesce(F.max("_fanout"), F.lit(0)).cast("long").alias("max_fanout"),
    ).select(F.col("depth").cast("int"), "n_concepts", "n_multi_parent", "n_leaves", "max_fanout")


# Closure index ----------------------------------------------------------------------------------


def _closure(run: HierarchyRun) -> ClosureIndex:
    return run.closure_index(state_dir=_closure_state_dir(run))


def concept_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense ids 0..N-1 in binary string order."""
    return closure_ops.concept_ids(HierarchyRun(spark, tables_dir, "concept_ids").concepts)


def encode_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct edge with both ends replaced by concept ids."""
    run = HierarchyRun(spark, tables_dir, "encode_edges")
    return closure_ops.encode_edges(run.edges, closure_ops.concept_ids(run.concepts))


def build_closure_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build ids and closure pairs, and write them as ``concept id`` and ``a 1 d`` text.

    Completed rounds of the closure loop are kept under a folder named after
    the edge set, so a stopped build resumes after its last completed round.
    Returns the pairs ``(ancestor_id, descendant_id)``.
    """
    run = HierarchyRun(spark, tables_dir, "build_closure_index")
    run.quarantine(facts=False)
    index = _closure(run)
    text_index.write_id_dictionary(index.ids, f"{run.run_dir}/ids")
    text_index.write_closure_triples(index.pairs, f"{run.run_dir}/pairs")
    return index.pairs


def reload_closure_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the closure index as text, read it back, check the ids and return the pairs read."""
    run = HierarchyRun(spark, tables_dir, "reload_closure_index")
    index = _closure(run)
    ids_path, pairs_path = f"{run.run_dir}/ids", f"{run.run_dir}/pairs"
    text_index.write_id_dictionary(index.ids, ids_path)
    text_index.write_closure_triples(index.pairs, pairs_path)
    ids = text_index.read_id_dictionary(spark, ids_path)
    _require_same(ids, closure_ops.concept_ids(run.concepts), "ids read back")
    return text_index.read_closure_triples(spark, pairs_path)


def cyclic_concepts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concepts that are their own ancestor through a cycle of edges."""
    return closure_ops.cyclic_concepts(_closure(HierarchyRun(spark, tables_dir, "cyclic_concepts")))


def descendant_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct proper descendants and ancestors of every concept."""
    return closure_ops.descendant_counts(_closure(HierarchyRun(spark, tables_dir, "descendant_counts")))


def closure_growth_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs added per round of the closure build, with the running total.

    Sizes a cluster for the closure from a smaller hierarchy, and shows
    cycles early: a concept pairs with itself in the round equal to the
    length of its shortest cycle. The rounds a build kept are read back;
    missing ones are computed and kept.
    """
    run = HierarchyRun(spark, tables_dir, "closure_growth_by_round")
    ids = _closure(run).ids
    rounds = closure_ops.closure_rounds(closure_ops.encode_edges(run.edges, ids), state_dir=_closure_state_dir(run))
    return closure_ops.closure_growth(rounds)


def hierarchy_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: concepts, roots, code width (null if the interval build fails), closure size."""
    run = HierarchyRun(spark, tables_dir, "hierarchy_stats")
    try:
        width = run.interval_index.width
    except EncodingError:
        width = None
    n_concepts = run.concepts.count()
    n_roots = graph.roots(run.edges, run.concepts).count()
    n_pairs = _closure(run).pairs.count() if n_concepts else 0
    if not n_concepts:
        width = None
    return spark.createDataFrame(
        [(n_concepts, n_roots, width, n_pairs)],
        "n_concepts bigint, n_roots bigint, width int, n_closure_pairs bigint",
    )


def _require_same(left: DataFrame, right: DataFrame, what: str) -> None:
    cols = left.columns
    right = right.select(*cols)
    if not left.exceptAll(right).isEmpty() or not right.exceptAll(left).isEmpty():
        raise AssertionError(f"{what} differ from the built index")
