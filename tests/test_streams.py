"""Fact streams: late and repeated lines, restarts, and a stored table with one row per key."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from hierarchy_engine.operators.answers import facts_near
from tests.conftest import SCRATCH, iri

LINES = "src string, line_no bigint, line string, loaded_at timestamp"
OCTOBER, JANUARY = dt.datetime(2026, 10, 1, 1), dt.datetime(2027, 1, 9, 1)


def _line(day, number, instance, concept, loaded_at):
    return (f"abox/{day}/b.nt", number, f"{iri(instance)} <urn:p:type> {iri(concept)} .", loaded_at)


FIRST = [_line("2026-10-01", 1, "a", "dog", OCTOBER), _line("2026-10-01", 2, "b", "cat", None), ("abox/2026-10-01/b.nt", 3, "two terms", OCTOBER)]
# After the restart: the first three lines again, a file that is months late, the same fact on a line of its own, and one without a day.
SECOND = [*FIRST, *FIRST[:1], _line("2026-08-01", 1, "a", "animal", JANUARY), _line("2026-10-01", 4, "a", "dog", OCTOBER), ("late.nt", 1, FIRST[0][2], None)]


def _streamed(spark, start):
    """Run ``start(lines, out, checkpoint)`` over two deliveries with a stop in between; returns the output folder."""
    root = tempfile.mkdtemp(prefix="stream-", dir=SCRATCH)
    for rows in (FIRST, SECOND):
        spark.createDataFrame(rows, LINES).repartition(3).write.mode("append").parquet(f"{root}/landing")
        lines = spark.readStream.schema(LINES).option("maxFilesPerTrigger", 2).parquet(f"{root}/landing")
        start(lines, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return f"{root}/out"


QUERIES = "query_id bigint, concept string"


def test_a_batch_reads_only_facts_near_its_subconcepts(spark):
    path = f"{tempfile.mkdtemp(prefix='near-', dir=SCRATCH)}/facts"
    spark.range(1024).withColumnRenamed("id", "lo").write.parquet(path)
    members = spark.createDataFrame([(3,), (5,), (700,), (1023,)], "lo bigint")
    near = facts_near(spark.read.parquet(path), members, width=10)
    assert sorted(r.lo for r in near.collect()) == [3, 4, 5, 700, 1023]
    assert "GreaterThanOrEqual(lo,700)" in near._jdf.queryExecution().toString()
    assert facts_near(spark.read.parquet(path), members.limit(0), width=10).isEmpty()
