"""Turn messages that quote each other into conversations in reply order.

A quoted line starts with one ``>`` per quote level. Quoted lines are
normalised, hashed and looked up among the lines that earlier messages of the
conversation wrote themselves; this links a message to those it answers. The
result has every message without its quotes, next to the thread it belongs to.

Only built-in SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hierarchy_engine.workspace import materialize, materialize_observed

_MARKS = r"^(?:\s*>)+"
# Turns that are searched together for the writer of a line, which bounds the rows of a line that a whole conversation repeats.
_BLOCK_TURNS = 64


def _normal(line: Column) -> Column:
    """A line without quote marks, outer white space and case; inner white space is one space."""
    return F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, _MARKS, ""), r"\s+", " ")))


def _level(line: Column) -> Column:
    """The number of quote marks a line starts with."""
    marks = F.regexp_extract(line, _MARKS, 0)
    return F.length(marks) - F.length(F.replace(marks, F.lit(">")))


def _latest_writers(lines: DataFrame) -> DataFrame:
    """``origin`` for each ``conv_id``, ``hash`` and ``turn`` that quotes a line: the latest earlier turn that wrote it.

    Turns are searched in blocks; a block without an earlier writer takes the last one of the blocks before it.
    """
    line, wrote = ["conv_id", "hash"], F.when(F.col("level") == 0, F.col("turn"))
    turns = (
        lines.where("conv_id IS NOT NULL AND turn IS NOT NULL")
        .groupBy(*line, F.floor(F.col("turn") / _BLOCK_TURNS).alias("block"), "turn")
        .agg(F.max(wrote).alias("writer"), F.max("level").alias("level"))
    )
    before = (Window.unboundedPreceding, -1)
    in_block = F.last("writer", ignorenulls=True).over(Window.partitionBy(*line, "block").orderBy("turn").rowsBetween(*before))
    in_others = F.last("last", ignorenulls=True).over(Window.partitionBy(*line).orderBy("block").rowsBetween(*before))
    blocks = turns.groupBy(*line, "block").agg(F.max("writer").alias("last")).select(*line, "block", in_others.alias("carried"))
    found = turns.withColumn("near", in_block).where("level > 0").join(blocks, [*line, "block"])
    return found.select(*line, "turn", F.coalesce("near", "carried").alias("origin"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """One row per row of ``messages`` (``conv_id``, ``turn``, ``role``, ``text``), in reply order.

    * ``reply_to``: the latest earlier turn that wrote a line quoted at level 1; null if there is none
    * ``thread``: the turn that the chain of replies starts from; messages without quotes start their own
    * ``quote_levels``, ``n_quoted``, ``n_linked``: deepest level, quoted lines, and those found in an earlier turn
    * ``text``: the message without quoted lines, trimmed

    Rows are sorted by ``conv_id``, ``thread`` and ``turn``. A line that several
    earlier turns wrote belongs to the latest of them. A null text is empty;
    repeated turns keep every row and count as one message in links; rows
    without an id or turn quote nothing. Other columns are ignored.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    rows = materialize(
        messages.select(
            F.monotonically_increasing_id().alias("row"),
            "conv_id",
            F.col("turn").cast("long"),
            "role",
            F.transform(lines, lambda x: F.struct(_level(x).alias("level"), F.xxhash64(_normal(x)).alias("hash"), x.alias("line"))).alias("lines"),
        )
    )
    blank = F.xxhash64(F.lit(""))
    each = rows.select("row", "conv_id", "turn", F.inline("lines")).where(F.col("hash") != blank)
    # One row per line and turn, so a line that everybody writes joins once.
    quoted = each.where("level > 0").join(_latest_writers(each), ["conv_id", "hash", "turn"], "left")
    earlier = F.col("origin").isNotNull()
    links = quoted.groupBy("row").agg(
        F.max(F.when(earlier & (F.col("level") == 1), F.col("origin"))).alias("reply_to"),
        F.max("level").alias("quote_levels"),
        F.count(F.lit(1)).alias("n_quoted"),
        F.count(F.when(earlier, F.lit(1))).alias("n_linked"),
    )
    own = F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["line"]), "\n")
    linked = materialize(rows.join(links, "row", "left").withColumn("text", F.regexp_replace(own, r"^\s+|\s+$", "")).drop("lines"))

    # Follow the replies upwards, twice as far in every round; messages that have reached their first turn rest.
    replies = linked.where("reply_to IS NOT NULL").groupBy("conv_id", "turn").agg(F.max("reply_to").alias("thread"))
    replies, climbing = replies.withColumn("open", F.lit(True)), 1
    while climbing:
        above = replies.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("higher"))
        moved = replies.where("open").join(above, ["conv_id", "thread"], "left")
        moved = moved.select("conv_id", "turn", F.coalesce("higher", "thread").alias("thread"), F.col("higher").isNotNull().alias("open"))
        replies, seen = materialize_observed(replies.where("NOT open").union(moved), F.sum(F.col("open").cast("int")).alias("open"))
        climbing = seen["open"] or 0
    threaded = linked.join(replies.drop("open"), ["conv_id", "turn"], "left")
    return (
        threaded.select(
            "conv_id",
            F.coalesce("thread", "turn").alias("thread"),
            "turn",
            "role",
            "reply_to",
            F.coalesce("quote_levels", F.lit(0)).alias("quote_levels"),
            F.coalesce("n_quoted", F.lit(0)).alias("n_quoted"),
            F.coalesce("n_linked", F.lit(0)).alias("n_linked"),
            "text",
        )
        .repartitionByRange("conv_id", "thread", "turn")
        .sortWithinPartitions("conv_id", "thread", "turn")
    )
