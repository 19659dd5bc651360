"""Triple lines: white-space and ending variants, skipped and quarantined lines."""

from __future__ import annotations

from hierarchy_engine import plans
from tests.conftest import write_tables

GOOD = [
    "<a> <p> <b> .",
    "<a> <p> <b>.",
    "<a> <p> <b>",
    "<a>\t<p>\t<b> .",
    "<a>  <p>  <b> .",
    "<a> <p> <b> . ",
    "<a> <p> <b> .\r",
    "_:x <p> _:y .",
]
SKIPPED = {"": "blank", "   \t": "blank", "# a comment here": "comment", "  # indented": "comment"}
BAD = ['<a> <p>', '<a> <p> "two words" .', '<a> <p> "x"@en .']


def test_edges_from_line_variants(spark):
    folder = write_tables(spark, tbox_lines=GOOD + list(SKIPPED) + BAD)
    edges = {(r.parent, r.child): r.n_lines for r in plans.ingest_tbox(spark, folder).collect()}
    assert edges == {("<b>", "<a>"): 7, ("_:y", "_:x"): 1}


def test_malformed_line_kinds(spark):
    folder = write_tables(spark, tbox_lines=GOOD + list(SKIPPED), abox_lines=BAD)
    kinds = {(r.source, r.line): r.kind for r in plans.malformed_lines(spark, folder).collect()}
    expected = {("tbox", line): kind for line, kind in SKIPPED.items()}
    expected.update({("abox", line): "malformed" for line in BAD})
    assert kinds == expected


def test_fact_bag_keeps_repeats_but_not_copies(spark):
    folder = write_tables(spark, tbox_lines=["<c> <p> <d> ."])
    # Same fact on two lines, plus one physical line delivered twice.
    rows = [
        ("abox/2026-10-01/b.nt", 1, "<i> <t> <c> .", None),
        ("abox/2026-10-01/b.nt", 2, "<i> <t> <c> .", None),
        ("abox/2026-10-02/b.nt", 1, "<j> <t> <c> .", None),
        ("abox/2026-10-02/b.nt", 1, "<j> <t> <c> .", None),
        ("abox/2026-10-02/b.nt", 2, '<j> <name> "J" .', None),
    ]
    spark.createDataFrame(rows, "src string, line_no bigint, line string, loaded_at timestamp").write.mode(
        "overwrite"
    ).parquet(f"{folder}/abox_lines.parquet")
    facts = plans.ingest_abox(spark, folder).collect()
    assert sorted((r.instance, r.line_no) for r in facts) == [("<i>", 1), ("<i>", 2), ("<j>", 1)]
    dup = plans.duplicate_facts(spark, folder).collect()
    assert [(r.instance, r.n_lines, r.n_files) for r in dup] == [("<i>", 2, 1)]
