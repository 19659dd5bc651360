"""Index text files: line formats and exact round trips."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from hierarchy_engine import plans
from hierarchy_engine.operators import closure as closure_ops
from hierarchy_engine.operators.encoding import build_interval_index
from hierarchy_engine.sources import text_index
from hierarchy_engine.sources.triples import distinct_edges
from tests.conftest import SCRATCH, iri, write_tables

EDGES = [("A", "B"), ("A", "C"), ("B", "D"), ("C", "D"), ("Z", "C"), ("Z", "H")]


def _tables(spark):
    return write_tables(spark, edges=[(iri(p), iri(c)) for p, c in EDGES])


def test_exception_lines_have_trailing_space_and_sorted_children(spark):
    folder = _tables(spark)
    edges = distinct_edges(spark.read.parquet(f"{folder}/tbox_lines.parquet"))
    index = build_interval_index(edges)
    out = tempfile.mkdtemp(dir=SCRATCH) + "/exceptions"
    text_index.write_exception_index(index.exceptions, out)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines and all(line.endswith(" ") for line in lines)
    for line in lines:
        children = [int(x) for x in line.split()[1::2]]
        assert children == sorted(children)


def test_interval_round_trip(spark):
    folder = _tables(spark)
    back = plans.reload_interval_index(spark, folder)
    built = plans.build_interval_index(spark, folder)
    assert back.exceptAll(built).count() == 0 and built.exceptAll(back).count() == 0


def test_closure_round_trip(spark):
    folder = _tables(spark)
    back = plans.reload_closure_index(spark, folder)
    built = plans.build_closure_index(spark, folder)
    assert back.exceptAll(built).count() == 0 and built.exceptAll(back).count() == 0


def test_closure_lines(spark):
    pairs = spark.createDataFrame([(3, 7)], "ancestor_id bigint, descendant_id bigint")
    ids = spark.createDataFrame([("<a>", 3)], "concept string, id bigint")
    out = tempfile.mkdtemp(dir=SCRATCH)
    text_index.write_closure_triples(pairs, f"{out}/pairs")
    text_index.write_id_dictionary(ids, f"{out}/ids")
    assert [r.value for r in spark.read.text(f"{out}/pairs").collect()] == ["3 1 7"]
    assert [r.value for r in spark.read.text(f"{out}/ids").collect()] == ["<a> 3"]
    assert closure_ops.concept_ids(ids.select("concept")).select(F.col("id")).first().id == 0
