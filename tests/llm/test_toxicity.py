"""The toxicity classifier on held-out rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from hierarchy_engine.llm.toxicity import fit_toxicity_model, score_toxicity

WORDS = [f"w{k}é" for k in range(400)]


def text(seed: int, toxic: bool) -> str:
    """Ordinary words; the toxic ones have forms of one invented stem, or two harmless words in a row."""
    rng = random.Random(seed)
    words = rng.choices(WORDS, k=rng.choice([30, 80, 300]))
    for _ in range(3 * toxic):
        words.insert(rng.randrange(len(words)), f"Grobl{rng.choice('abcdefgh')}!" if seed % 2 else "w1é w2é")
    return " ".join(words)


def test_held_out_texts_are_told_apart(spark):
    rows = [(k, text(k, k % 5 == 0), int(k % 5 == 0), 0.5) for k in range(4000)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, score double")
    docs = table.drop("toxic")
    model = fit_toxicity_model(docs, table.where("doc_id % 4 <> 2").select("doc_id", "toxic"))
    assert 0 < len(model.slots) < 3000
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    held_out = [(scores[k] >= 0.3, label == 1) for k, _, label, _ in rows if k % 4 == 2]
    assert np.mean([a == b for a, b in held_out]) > 0.97
    again = fit_toxicity_model(docs.repartition(5), table.where("doc_id % 4 <> 2").select("doc_id", "toxic"))
    assert (again.weights == model.weights).all()


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, " \n"), (3, "w " * 200_000)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, None), (9, 1)], "doc_id bigint, toxic int")
    model = fit_toxicity_model(docs, labels)
    assert sorted((r.doc_id or 0, r.score) for r in score_toxicity(docs, model).collect()) == [(0, 0.0), (1, 0.0), (2, 0.0), (2, 0.0), (3, 0.0)]
    one = fit_toxicity_model(docs, labels.selectExpr("3L AS doc_id", "1 AS toxic"))
    assert score_toxicity(docs, one).where("doc_id = 3").first().score > 0.5
    assert score_toxicity(docs.limit(0), one).count() == 0
