"""Parse N-Triples source lines into hierarchy edges and type facts.

The predicate is never inspected: every well-formed hierarchy line is a
subclass edge (subject = child, object = parent) and every well-formed fact
line is a type fact (subject = instance, object = concept). Blank and comment
lines are skipped; any other line that does not match is quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierarchy_engine.functions import line_kind, triple_object, triple_predicate, triple_subject
from hierarchy_engine.functions.terms import BLANK_PATTERN, COMMENT_PATTERN, LITERAL_PATTERN


def parse_lines(lines: DataFrame) -> DataFrame:
    """Distinct triple and malformed lines, each parsed once: facts, edges and quarantine are all read from it.

    Rows identical in all columns are one line delivered twice and give one
    row. A triple has ``subject`` and ``object`` and no ``line``; a malformed line
    keeps its ``line`` and has neither.
    """
    line = F.col("line")
    skipped = F.coalesce(line.rlike(BLANK_PATTERN) | line.rlike(COMMENT_PATTERN), F.lit(False))
    parsed = lines.where(~skipped).distinct().select(
        "*",
        F.nullif(triple_subject(line), F.lit("")).alias("subject"),
        F.nullif(triple_object(line), F.lit("")).alias("object"),
    )
    return parsed.withColumn("line", F.when(F.col("subject").isNull(), line))


def hierarchy_edges(parsed: DataFrame) -> DataFrame:
    """Distinct ``(parent, child)`` edges of parsed lines with ``n_lines``, the source lines stating each."""
    return (
        parsed.where(F.col("subject").isNotNull())
        .groupBy(F.col("object").alias("parent"), F.col("subject").alias("child"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def distinct_edges(tbox_lines: DataFrame) -> DataFrame:
    """Distinct ``(parent, child)`` edges of raw hierarchy lines, without line counts."""
    return hierarchy_edges(parse_lines(tbox_lines)).select("parent", "child")


def type_facts(parsed: DataFrame) -> DataFrame:
    """The fact bag of parsed lines: one row per line, ``(src, line_no, instance, concept, loaded_at)``."""
    return parsed.where(F.col("subject").isNotNull()).select(
        "src",
        "line_no",
        F.col("subject").alias("instance"),
        F.col("object").alias("concept"),
        "loaded_at",
    )


def statements(lines: DataFrame) -> DataFrame:
    """``(subject, predicate, object)`` of every well-formed raw line; repeated lines repeat their row."""
    line = F.col("line")
    terms = lines.select(triple_subject(line).alias("subject"), triple_predicate(line).alias("predicate"), triple_object(line).alias("object"))
    return terms.where("subject <> ''")


def literals(lines: DataFrame) -> DataFrame:
    """``(subject, predicate, literal)`` of every raw line that states a literal; repeated lines repeat their row."""
    terms = lines.select(
        *[F.regexp_extract("line", LITERAL_PATTERN, k).alias(name) for k, name in ((1, "subject"), (2, "predicate"), (3, "literal"))]
    )
    return terms.where("subject <> ''")


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines that are neither triples, blank nor comments: ``(src, line_no, line)``."""
    return parsed.where(F.col("subject").isNull()).select("src", "line_no", "line")


def malformed_lines(tbox_lines: DataFrame, abox_lines: DataFrame) -> DataFrame:
    """Every non-triple line of either input with its ``kind`` (blank, comment, malformed).

    Rows identical in all columns of their table count once.
    """

    def tagged(lines: DataFrame, source: str) -> DataFrame:
        kind = line_kind(F.col("line"))
        return (
            lines.dropDuplicates()
            .select(F.lit(source).alias("source"), "src", "line_no", "line", kind.alias("kind"))
            .where(F.col("kind") != F.lit("triple"))
        )

    return tagged(tbox_lines, "tbox").unionByName(tagged(abox_lines, "abox"))
