"""Dense ranks over a global order without pulling data into one task.

A global ``row_number()`` window sends every row to one task, and a window
per group sends a whole group to one task, which breaks when one group holds
a large share of the rows. Here the rows are range-partitioned and sorted
instead, so a large group spreads over many tasks. Each row takes its position
inside its partition; one row per partition (or per partition and group) then
gives the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hierarchy_engine.workspace import materialize

_PART = "_rank_part"
_MONO = "_rank_mono"
_OFFSET = "_rank_offset"
_FIRST = "_rank_first"
_SIZE = "_rank_size"


def _sorted_and_stored(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` in ascending ``order``, stored with each row's partition and place.

    The offsets must come from the very layout the ranks are read from, also
    after an executor is lost, so the sorted rows are written once.
    """
    return materialize(
        df.orderBy(*[F.col(c).asc() for c in order]).select(
            "*",
            F.spark_partition_id().alias(_PART),
            F.monotonically_increasing_id().alias(_MONO),
        )
    )


def global_rank(df: DataFrame, order: Sequence[str], rank_col: str = "rank", start: int = 0) -> DataFrame:
    """Add ``rank_col``: the row's position in ascending ``order``, counted from ``start``.

    ``order`` must identify rows uniquely so that the ranks are reproducible.
    """
    stored = _sorted_and_stored(df, order)
    sizes = stored.groupBy(_PART).agg(F.count(F.lit(1)).alias(_SIZE), F.min(_MONO).alias(_FIRST))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = sizes.select(_PART, _FIRST, F.coalesce(F.sum(_SIZE).over(before), F.lit(0)).alias(_OFFSET))
    return (
        stored.join(F.broadcast(offsets), _PART)
        .withColumn(rank_col, F.col(_OFFSET) + F.col(_MONO) - F.col(_FIRST) + F.lit(start).cast("long"))
        .drop(_PART, _MONO, _OFFSET, _FIRST)
    )


def rank_within_groups(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    rank_col: str = "rank",
    count_col: str = "group_size",
) -> DataFrame:
    """Add ``rank_col`` (1..n inside each group, ascending ``order``) and ``count_col`` (n).

    ``group`` plus ``order`` must identify rows uniquely, and ``group`` columns
    hold no nulls. Offsets are kept per partition and group and joined on both,
    so the rows of a huge group stay spread over the partitions it was sorted into.
    """
    stored = _sorted_and_stored(df, [*group, *order])
    parts = stored.groupBy(_PART, *group).agg(F.count(F.lit(1)).alias(_SIZE), F.min(_MONO).alias(_FIRST))
    # At most one row per partition for each group.
    by_group = Window.partitionBy(*group)
    before = by_group.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        _PART,
        *group,
        _FIRST,
        F.coalesce(F.sum(_SIZE).over(before), F.lit(0)).alias(_OFFSET),
        F.sum(_SIZE).over(by_group).alias(count_col),
    )
    return (
        stored.join(offsets, [_PART, *group])
        .withColumn(rank_col, F.col(_OFFSET) + F.col(_MONO) - F.col(_FIRST) + F.lit(1))
        .drop(_PART, _MONO, _OFFSET, _FIRST)
    )
