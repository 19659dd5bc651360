"""Links between records, summarised by the concepts at both ends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierarchy_engine.operators.salting import salted_join
from hierarchy_engine.workspace import materialize


def record_links(statements: DataFrame, records: DataFrame) -> DataFrame:
    """Distinct ``(subject, predicate, object)`` whose object is one of ``records`` (distinct ``record``).

    Most statements say what type a record has. They are dropped by the join,
    before anything is compared for repeats.
    """
    targets = records.select(F.col("record").alias("object"))
    return salted_join(statements, targets, "object", ["subject", "predicate"]).select("subject", "predicate", "object").distinct()


def link_summary(links: DataFrame, types: DataFrame) -> DataFrame:
    """Links per pair of types and predicate: ``(source_concept, predicate, target_concept, n_links)``.

    ``types`` are distinct ``(instance, concept)``. A link counts once for each
    pair of types of its ends, and not at all if an end has none. A record that a
    large share of the links leaves or enters is split on either side, and
    links are added up by source concept before their targets are looked up.
    """
    sources = types.select(F.col("instance").alias("subject"), F.col("concept").alias("source_concept"))
    targets = types.select(F.col("instance").alias("object"), F.col("concept").alias("target_concept"))
    leaving = materialize(
        salted_join(links, sources, "subject", ["predicate", "object"])
        .groupBy("source_concept", "predicate", "object")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    entering = salted_join(leaving, targets, "object", ["source_concept", "predicate"])
    return entering.groupBy("source_concept", "predicate", "target_concept").agg(F.sum("n").alias("n_links"))
