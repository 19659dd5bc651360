"""Text files of the two indexes, and readers that rebuild the indexes from them alone.

Formats, one record per line, fields separated by single spaces:

* interval dictionary: ``concept lo bits`` (the width ``W`` is the largest ``bits``);
* exception index: ``parent_lo child_lo child_bits child_lo child_bits ... `` with a
  trailing space, one line per parent, children by ascending ``child_lo``;
* id dictionary: ``concept id``;
* closure: ``ancestor_id 1 descendant_id``.

Writers run in parallel, one part file per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierarchy_engine.functions import shift_left


def _write_lines(lines: DataFrame, path: str) -> None:
    lines.write.mode("errorifexists").text(path)


def write_interval_dictionary(dictionary: DataFrame, path: str) -> None:
    line = F.concat_ws(" ", F.col("concept"), F.col("lo").cast("string"), F.col("bits").cast("string"))
    _write_lines(dictionary.select(line.alias("value")), path)


def write_exception_index(exceptions: DataFrame, path: str) -> None:
    children = exceptions.groupBy("parent_lo").agg(
        F.array_sort(F.collect_list(F.struct("child_lo", "child_bits"))).alias("children")
    )
    rendered = F.array_join(
        F.transform(
            F.col("children"),
            lambda c: F.concat(c["child_lo"].cast("string"), F.lit(" "), c["child_bits"].cast("string"), F.lit(" ")),
        ),
        "",
    )
    line = F.concat(F.col("parent_lo").cast("string"), F.lit(" "), rendered)
    _write_lines(children.select(line.alias("value")), path)


def write_id_dictionary(ids: DataFrame, path: str) -> None:
    line = F.concat_ws(" ", F.col("concept"), F.col("id").cast("string"))
    _write_lines(ids.select(line.alias("value")), path)


def write_closure_triples(pairs: DataFrame, path: str) -> None:
    line = F.concat_ws(" ", F.col("ancestor_id").cast("string"), F.lit("1"), F.col("descendant_id").cast("string"))
    _write_lines(pairs.select(line.alias("value")), path)


def _text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).where(F.length(F.trim(F.col("value"))) > 0)


def read_interval_dictionary(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """``(concept, lo, hi, bits)`` and ``W`` from dictionary lines; ``hi = lo + 2^(W - bits)``."""
    pattern = r"^(\S+) (-?\d+) (\d+)$"
    rows = _text(spark, path).select(
        F.regexp_extract("value", pattern, 1).alias("concept"),
        F.regexp_extract("value", pattern, 2).cast("long").alias("lo"),
        F.regexp_extract("value", pattern, 3).cast("int").alias("bits"),
    )
    width = int(rows.agg(F.max("bits")).first()[0] or 0)
    w = F.lit(width).cast("int")
    dictionary = rows.select(
        "concept", "lo", (F.col("lo") + shift_left(F.lit(1), w - F.col("bits"))).alias("hi"), "bits"
    )
    return dictionary, width


def read_exception_index(spark: SparkSession, path: str, width: int) -> DataFrame:
    """``(parent_lo, child_lo, child_hi, child_bits)`` from exception lines and the width ``W``."""
    tokens = F.split(F.trim(F.col("value")), " ")
    parsed = _text(spark, path).select(tokens.alias("t"))
    pairs = parsed.select(
        F.col("t")[0].cast("long").alias("parent_lo"),
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.floor((F.size("t") - 1) / 2).cast("int") - 1),
                lambda i: F.struct(
                    F.col("t")[i * 2 + 1].cast("long").alias("child_lo"),
                    F.col("t")[i * 2 + 2].cast("int").alias("child_bits"),
                ),
            )
        ).alias("c"),
    )
    w = F.lit(width).cast("int")
    return pairs.select(
        "parent_lo",
        F.col("c.child_lo").alias("child_lo"),
        (F.col("c.child_lo") + shift_left(F.lit(1), w - F.col("c.child_bits"))).alias("child_hi"),
        F.col("c.child_bits").alias("child_bits"),
    )


def read_id_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """``(concept, id)`` from ``concept id`` lines."""
    pattern = r"^(\S+) (-?\d+)$"
    return _text(spark, path).select(
        F.regexp_extract("value", pattern, 1).alias("concept"),
        F.regexp_extract("value", pattern, 2).cast("long").alias("id"),
    )


def read_closure_triples(spark: SparkSession, path: str) -> DataFrame:
    """``(ancestor_id, descendant_id)`` from ``a 1 d`` lines; the middle token is ignored."""
    pattern = r"^(-?\d+) \S+ (-?\d+)$"
    return _text(spark, path).select(
        F.regexp_extract("value", pattern, 1).cast("long").alias("ancestor_id"),
        F.regexp_extract("value", pattern, 2).cast("long").alias("descendant_id"),
    )
