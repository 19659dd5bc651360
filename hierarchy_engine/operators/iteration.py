"""Semi-naive fixpoint loops over DataFrames, with lineage cut every round.

Recursive SQL enumerates paths and has fixed depth and row limits, so
recursion over graphs runs as a loop of joins on the newest rows only. Each
round is written to the shared folder before the next starts. Once the known rows
are many, they lie in buckets of their key, so that later rounds shuffle only
their own candidates and read the known rows where they lie. Before that, a file
per bucket and round would cost more than shuffling them. With a state folder, a
stopped job resumes after its last completed round.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
import uuid

from pyspark.sql import DataFrame, SparkSession

from hierarchy_engine.workspace import scratch_dir

_DONE = ".done"
# Bucketed tables that candidates are compared with one after the other; more are merged into one.
_MOST_TABLES = 6
# Known rows per bucket from which buckets are worth their files.
_ROWS_PER_BUCKET = 50_000


@dataclass
class FixpointResult:
    """All rows reached, as the list of per-round tables, and the number of rounds."""

    rounds: list[DataFrame]
    n_rounds: int

    def union(self) -> DataFrame:
        return reduce(lambda a, b: a.unionByName(b), self.rounds)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _completed_attempt(spark: SparkSession, marker: str) -> str | None:
    """The data folder recorded in a round's marker, or None if the round never finished."""
    fs, hpath = _fs(spark, marker)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return str(stream.readUTF())
    finally:
        stream.close()


def _write_marker(spark: SparkSession, marker: str, data_path: str) -> None:
    fs, hpath = _fs(spark, marker)
    stream = fs.create(hpath, False)
    try:
        stream.writeUTF(data_path)
    finally:
        stream.close()


def semi_naive(
    seed: DataFrame,
    step: Callable[[DataFrame, DataFrame], DataFrame],
    key: Sequence[str],
    state_dir: str | None = None,
) -> FixpointResult:
    """Iterate ``delta <- step(delta, known) minus known`` until no new row appears.

    ``step(delta, known)`` derives candidate rows from the previous round's new
    rows; candidates are made distinct on ``key`` and rows whose ``key`` is
    already known are dropped. Columns outside ``key`` must be determined by it. ``seed`` must be distinct on ``key``. With
    ``state_dir``, each round is stored below it with a marker written last,
    and a later call with the same folder continues after the last marked round.
    """
    spark = seed.sparkSession
    key = list(key)
    rounds: list[DataFrame] = []
    k = 0
    if state_dir is not None:
        while (done := _completed_attempt(spark, f"{state_dir}/round-{k:05d}{_DONE}")) is not None:
            # An empty round has no files that could tell its columns.
            rounds.append(spark.read.schema(seed.schema).parquet(done))
            k += 1
        if rounds and rounds[-1].isEmpty():
            # The stored loop already reached its fixpoint.
            return FixpointResult(rounds=rounds, n_rounds=k - 1)
    known = _KnownRows(spark, key)
    try:
        if rounds:
            for stored in rounds:
                known.keep(stored, stored.count())
        else:
            rounds.append(_store(known, seed, state_dir, 0)[0])
            k = 1
        while True:
            candidates = step(rounds[-1], reduce(lambda a, b: a.unionByName(b), rounds))
            fresh, n_fresh = _store(known, known.without(candidates), state_dir, k)
            if not n_fresh:
                break
            rounds.append(fresh)
            k += 1
    finally:
        known.release()
    return FixpointResult(rounds=rounds, n_rounds=k)


class _KnownRows:
    """All rows found so far: as each round stored them while they are few, then in tables bucketed by ``key``.

    Spark reads buckets only through its catalog, so the tables have names there while the loop runs.
    """

    def __init__(self, spark: SparkSession, key: list[str]):
        self.spark, self.key = spark, key
        self.n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.few: list[DataFrame] = []
        self.n_few = 0
        self.tables: list[str] = []
        self.named: list[str] = []

    def write(self, df: DataFrame, path: str) -> str:
        """Write ``df`` to ``path`` and return its name in the catalog."""
        name = f"known_rows_{uuid.uuid4().hex}"
        self.named.append(name)
        dealt = df.repartition(self.n_buckets, *self.key)
        dealt.write.bucketBy(self.n_buckets, *self.key).sortBy(*self.key).option("path", path).format("parquet").saveAsTable(name)
        return name

    def add(self, name: str) -> None:
        self.tables.append(name)
        if len(self.tables) > _MOST_TABLES:
            everything = reduce(lambda a, b: a.unionByName(b), [self.spark.table(t).select(*self.key) for t in self.tables])
            self.tables = [self.write(everything, scratch_dir(self.spark))]

    def keep(self, stored: DataFrame, n_rows: int) -> None:
        """Add a stored round without buckets; all such rows move into buckets once they are many."""
        self.few.append(stored.select(*self.key))
        self.n_few += n_rows
        if self.n_few >= self.n_buckets * _ROWS_PER_BUCKET:
            self.add(self.write(reduce(lambda a, b: a.unionByName(b), self.few), scratch_dir(self.spark)))
            self.few, self.n_few = [], 0

    def without(self, candidates: DataFrame) -> DataFrame:
        """The candidates whose key isn't known, one row per key.

        Known rows are merged where they lie. Small files can hold many rows, and a broadcast would
        send all of them through the driver again in every round.
        """
        fresh = candidates.dropDuplicates(self.key)
        if self.few:
            fresh = fresh.join(reduce(lambda a, b: a.unionByName(b), self.few).hint("merge"), self.key, "left_anti")
        for name in self.tables:
            fresh = fresh.join(self.spark.table(name).select(*self.key).hint("merge"), self.key, "left_anti")
        return fresh.select(*candidates.columns)

    def release(self) -> None:
        """Take the names out of the catalog; the files stay."""
        for name in self.named:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _store(known: _KnownRows, df: DataFrame, state_dir: str | None, k: int) -> tuple[DataFrame, int]:
    """Write one round, add it to the known rows, and return the stored table with its row count."""
    spark = df.sparkSession
    # Every attempt writes to a new folder; the marker, written last, names
    # the attempt that completed, so a half-written round is never read.
    path = f"{state_dir}/round-{k:05d}-{uuid.uuid4().hex[:12]}" if state_dir else scratch_dir(spark)
    bucketed = bool(known.tables)
    if bucketed:
        known.add(known.write(df, path))
    else:
        df.write.parquet(path)
    if state_dir:
        _write_marker(spark, f"{state_dir}/round-{k:05d}{_DONE}", path)
    stored = spark.read.schema(df.schema).parquet(path)
    # Counted from the file footers: Spark reports no observed metrics for a plan it finds empty while running.
    n_rows = stored.count()
    if not bucketed:
        known.keep(stored, n_rows)
    return stored, n_rows
