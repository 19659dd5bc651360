"""Equi-joins that split popular keys, and shuffles that get more tasks as their rows grow.

A plain shuffle join sends all rows of a key to one task. Keys holding more than
one task's share are salted: their rows are spread over several sub-keys by a
deterministic hash, and the matching rows of the other side are repeated once per
sub-key. The hot-key table has at most one row per shuffle partition, so it is
safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierarchy_engine.workspace import materialize_observed

_SALT = "_salt"
N_SALT = "_n_salt"
_COUNT = "_rows"
# Rows that one task may hold at once in a join or an aggregation.
_ROWS_PER_TASK = 1_000_000


def _target_partitions(df: DataFrame) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def dealt(df: DataFrame, n_rows: int, key: str | list[str], always: bool = False) -> DataFrame:
    """``df`` dealt by ``key`` to so many tasks that each gets about a million of its ``n_rows`` rows.

    One task's rows are left as they are; with ``always`` they are dealt too. More rows get the session's
    number of shuffle partitions at least. That number is always given, as Spark otherwise merges partitions
    that are small before a join, however many rows the join makes of them. Two tables dealt for the same
    ``n_rows`` join without another shuffle.
    """
    key = [key] if isinstance(key, str) else key
    partitions = -(-n_rows // _ROWS_PER_TASK)
    if partitions > 1:
        return df.repartition(max(partitions, _target_partitions(df)), *key)
    return df.repartition(*key) if always else df


def n_joined(left: DataFrame, right: DataFrame, key: str) -> int:
    """How many rows an inner join on ``key`` gives, from the rows per key of both sides."""
    counts = [side.groupBy(key).agg(F.count(F.lit(1)).alias(name)) for side, name in ((left, "_left"), (right, "_right"))]
    return int(counts[0].join(counts[1], key).agg(F.sum(F.col("_left") * F.col("_right"))).first()[0] or 0)


def hot_keys(big: DataFrame, key: str | list[str], partitions: int | None = None) -> DataFrame | None:
    """Keys of ``big`` holding more than one task's share of rows, with a salt count each.

    Returns None when no key is hot. A hot key holds more than
    ``total / partitions`` rows, so there are fewer hot keys than partitions.
    """
    partitions = partitions or _target_partitions(big)
    key = [key] if isinstance(key, str) else key
    counts, stats = materialize_observed(
        big.groupBy(*key).agg(F.count(F.lit(1)).alias(_COUNT)), F.sum(_COUNT).alias("total"), F.max(_COUNT).alias("top")
    )
    total, top = int(stats["total"] or 0), int(stats["top"] or 0)
    share = max(-(-total // partitions), 1)
    if top <= share:
        return None
    return counts.where(F.col(_COUNT) > share).select(
        *key, F.ceil(F.col(_COUNT) / F.lit(share)).cast("int").alias(N_SALT)
    )


DETECT = object()


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str | list[str],
    salt_from: Sequence[str],
    hot: DataFrame | None | object = DETECT,
    n_rows: int = 0,
) -> DataFrame:
    """Inner equi-join of ``big`` and ``small`` on ``key`` that splits hot keys of ``big``.

    ``salt_from`` are columns of ``big`` whose hash spreads a hot key's rows;
    the salt is deterministic, so a retried task sees the same assignment.
    ``hot`` is a table from :func:`hot_keys` (None: no hot key); by default
    it is detected from ``big``. With ``n_rows``, the number of rows that the join
    handles or gives, the join gets more tasks where these are many.
    """
    if hot is DETECT:
        hot = hot_keys(big, key)
    if hot is None:
        return dealt(big, n_rows, key).join(dealt(small, n_rows, key), key)
    key = [key] if isinstance(key, str) else key
    hot = F.broadcast(hot)
    n_salt = F.coalesce(F.col(N_SALT), F.lit(1))
    salted_big = big.join(hot, key, "left").withColumn(
        _SALT, F.pmod(F.xxhash64(*[F.col(c) for c in salt_from]), n_salt).cast("int")
    )
    spread_small = small.join(hot, key, "left").withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), n_salt - F.lit(1)))
    )
    salted_key = [*key, _SALT]
    salted_big, spread_small = (dealt(side.drop(N_SALT), n_rows, salted_key) for side in (salted_big, spread_small))
    return salted_big.join(spread_small, salted_key).drop(_SALT)
