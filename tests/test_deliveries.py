"""Export days and load delays of fact lines, worked by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from hierarchy_engine import plans
from tests.conftest import iri, write_tables

FIRST, SECOND = dt.date(2026, 10, 1), dt.date(2026, 10, 2)
# source file, instance, concept, load time
LINES = [
    ("abox/2026-10-01/a.nt", "a", "dog", dt.datetime(2026, 10, 1, 0, 30)),
    ("abox/2026-10-01/a.nt", "a", "dog", dt.datetime(2026, 10, 3, 0, 0)),  # exactly 48 hours is in time
    ("abox/2026-10-01/a.nt", "b", "animal", dt.datetime(2026, 10, 3, 0, 0, 36)),
    ("abox/2026-10-01/a.nt", "c", "stone", None),
    ("abox/2026-10-02/a.nt", "d", "cat", None),
    ("abox/a.nt", "e", "dog", dt.datetime(2026, 12, 1)),
    ("abox/2026-13-45/a.nt", "f", "cat", dt.datetime(2026, 12, 1)),  # not a date
]


@pytest.fixture(scope="module")
def delivered(spark):
    tables = write_tables(
        spark,
        edges=[(iri("animal"), iri("dog")), (iri("animal"), iri("cat"))],
        queries=[(1, iri("animal")), (2, iri("dog")), (3, iri("stone"))],
    )
    rows = [(src, n, f"{iri(i)} <urn:p:type> {iri(c)} .", at) for n, (src, i, c, at) in enumerate(LINES)]
    rows += [rows[0], ("abox/2026-10-01/a.nt", 99, "two terms", None)]
    lines = spark.createDataFrame(rows, "src string, line_no bigint, line string, loaded_at timestamp")
    lines.write.mode("append").parquet(f"{tables}/abox_lines.parquet")
    return tables


def test_load_delays(spark, delivered):
    found = {r[0]: tuple(r)[1:] for r in plans.fact_load_delays(spark, delivered).collect()}
    assert found == {FIRST: (4, 1, 1, 48.01), SECOND: (1, 0, 1, None), None: (2, 0, 0, None)}


def test_answers_by_export_day(spark, delivered):
    found = {tuple(r) for r in plans.answer_counts_by_export_day(spark, delivered).collect()}
    assert found == {(1, FIRST, 3), (1, SECOND, 1), (1, None, 2), (2, FIRST, 2), (2, None, 1)}
