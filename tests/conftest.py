"""Shared Spark session and helpers that write small source tables for tests."""

from __future__ import annotations

import datetime as dt
import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))

SCRATCH = tempfile.mkdtemp(prefix="hierarchy-tests-", dir="/tmp")


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1; required, no default."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("hierarchy-engine-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="ck-", dir=SCRATCH))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


_counter = [0]


def write_tables(
    spark: SparkSession,
    edges: list[tuple[str, str]] | None = None,
    facts: list[tuple[str, str]] | None = None,
    queries: list[tuple[int, str | None]] | None = None,
    tbox_lines: list[str] | None = None,
    abox_lines: list[str] | None = None,
) -> str:
    """Write source tables to a fresh folder and return it.

    ``edges`` are ``(parent, child)`` and ``facts`` ``(instance, concept)``;
    both become well-formed triple lines. Raw ``*_lines`` are added verbatim.
    """
    _counter[0] += 1
    folder = tempfile.mkdtemp(prefix=f"tables-{_counter[0]}-", dir=SCRATCH)
    tlines = [f"{c} <urn:p:subClassOf> {p} ." for p, c in (edges or [])] + list(tbox_lines or [])
    alines = [f"{i} <urn:p:type> {c} ." for i, c in (facts or [])] + list(abox_lines or [])
    stamp = dt.datetime(2026, 10, 1, 12, 0, 0)
    spark.createDataFrame(
        [("tbox/t.nt", n + 1, line) for n, line in enumerate(tlines)], "src string, line_no bigint, line string"
    ).write.parquet(f"{folder}/tbox_lines.parquet")
    spark.createDataFrame(
        [("abox/2026-10-01/b.nt", n + 1, line, stamp + dt.timedelta(seconds=n)) for n, line in enumerate(alines)],
        "src string, line_no bigint, line string, loaded_at timestamp",
    ).write.parquet(f"{folder}/abox_lines.parquet")
    spark.createDataFrame(
        [(q, c, stamp) for q, c in (queries or [])], "query_id bigint, concept string, submitted_at timestamp"
    ).write.parquet(f"{folder}/type_queries.parquet")
    return folder


def iri(name: str) -> str:
    return f"<urn:c:{name}>"
