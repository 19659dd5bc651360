"""Similar concepts, by how specific the closest concept above both of them is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hierarchy_engine.operators.closure import ClosureIndex
from hierarchy_engine.operators.salting import salted_join
from hierarchy_engine.workspace import materialize


def _specificity(n_descendants: Column, n_concepts: int) -> Column:
    """1 for a concept without subconcepts, 0 for one above all others."""
    return F.lit(1.0) - F.log(n_descendants + F.lit(1)) / F.log(F.lit(float(n_concepts)))


def related_concepts(asked: DataFrame, index: ClosureIndex, sizes: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` most similar other concepts of each asked one: ``(source_id, id, rank, similarity, n_instances)``.

    ``asked`` has distinct ``source_id``; ``sizes`` has ``id``, ``n_descendants`` and
    ``n_instances`` of every concept. Only concepts with instances are suggested.
    Equal similarities are ordered by instances, then name.

    Two concepts are compared through a concept above both. Below one such
    concept, a wider candidate is the more similar one to everything there, so
    the first ``most + 1`` candidates (the asked concept may be among them) hold
    all that can be suggested through it. No asked concept meets the whole hierarchy.
    """
    measured = materialize(sizes)
    n_concepts = measured.count()
    selves = index.ids.select(F.col("id").alias("ancestor_id"), F.col("id").alias("descendant_id"))
    upward = materialize(index.pairs.select("ancestor_id", "descendant_id").unionByName(selves).distinct())

    candidates = measured.where("n_instances > 0").withColumnRenamed("id", "descendant_id")
    widest = Window.partitionBy("ancestor_id").orderBy(F.desc("n_descendants"), F.desc("n_instances"), "descendant_id")
    # Each task keeps the first rows of every ancestor before they are shuffled.
    listed = upward.join(candidates, "descendant_id").withColumn("place", F.row_number().over(widest)).where(F.col("place") <= most + 1)
    above = measured.where(F.col("n_descendants") + 1 < n_concepts).select(
        F.col("id").alias("ancestor_id"), _specificity(F.col("n_descendants"), n_concepts).alias("shared")
    )
    lists = materialize(listed.drop("place").join(above, "ancestor_id"))

    own = measured.select(F.col("id").alias("source_id"), _specificity(F.col("n_descendants"), n_concepts).alias("own"))
    asked_up = upward.withColumnRenamed("descendant_id", "source_id").join(asked.join(own, "source_id"), "source_id")
    # A top concept stands above most of the asked ones.
    met = salted_join(materialize(asked_up), lists, "ancestor_id", ["source_id"]).where("source_id <> descendant_id")
    compared = met.groupBy("source_id", F.col("descendant_id").alias("id"), "own", "n_descendants", "n_instances").agg(
        F.max("shared").alias("shared")
    )
    similarity = F.lit(2.0) * F.col("shared") / (F.col("own") + _specificity(F.col("n_descendants"), n_concepts))
    best = Window.partitionBy("source_id").orderBy(F.desc("similarity"), F.desc("n_instances"), "id")
    return (
        compared.withColumn("similarity", similarity)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= most)
        .select("source_id", "id", "rank", "similarity", "n_instances")
    )
