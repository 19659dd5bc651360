"""Match terms that miss the hierarchy only by their spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hierarchy_engine.workspace import materialize


def spelling_form(term: Column) -> Column:
    """What is left of a term when its spelling doesn't count.

    In this order: outer white space goes, then enclosing angle brackets; letters
    become small; ``https://`` at the start becomes ``http://``; one final slash goes.
    """
    bare = F.btrim(term, F.lit(" \t\r\n"))
    enclosed = bare.startswith("<") & bare.endswith(">")
    bare = F.lower(F.when(enclosed, F.substring(bare, F.lit(2), F.length(bare) - 2)).otherwise(bare))
    plain = F.regexp_replace(bare, "^https://", "http://")
    return F.when(plain.endswith("/"), F.left(plain, F.length(plain) - 1)).otherwise(plain)


def repair_candidates(terms: DataFrame, all_concepts: DataFrame) -> DataFrame:
    """Concepts that unknown terms may stand for: ``terms`` with ``concept`` and ``n_candidates``, one row per match.

    ``terms`` holds distinct ``term`` with any other columns. A term that is a concept needs no
    repair; one with several candidates is ambiguous.
    """
    unknown = terms.join(all_concepts.select(F.col("concept").alias("term")), "term", "left_anti")
    unknown = materialize(unknown.withColumn("_form", spelling_form(F.col("term"))))
    forms = all_concepts.select("concept", spelling_form(F.col("concept")).alias("_form"))
    # Few concepts are ever meant by a misspelt term, so counting starts from those.
    meant = materialize(forms.join(unknown.select("_form"), "_form", "left_semi"))
    counts = meant.groupBy("_form").agg(F.count(F.lit(1)).alias("n_candidates"))
    return unknown.join(meant, "_form").join(counts, "_form").drop("_form")
