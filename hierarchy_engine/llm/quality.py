"""A document quality classifier: random-indexing word vectors and a small network.

Every word has a fixed random index vector. The context vector of a word is the
sum of the index vectors of its neighbours in a sample of labelled texts. A
document is the mean of its words' context and index vectors; the length of the
mean index vector, and the share of neighbours that are the same word, tell how
much the document repeats itself. A two-layer
network scores the result, and a temperature fitted on rows it wasn't trained on
makes the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierarchy_engine.llm.words import batches_by_size, hash_words
from hierarchy_engine.workspace import materialize

# Words share 2**SLOT_BITS vectors of SIZE numbers, whatever the vocabulary.
SLOT_BITS, SIZE = 14, 32
HIDDEN = 32
WINDOW = 2


@dataclass
class QualityModel:
    """A fitted classifier; ``constant`` replaces the network if the labels held one class only."""

    vectors: np.ndarray | None = None
    centre: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: tuple[np.ndarray, ...] = ()
    temperature: float = 1.0
    constant: float | None = None


def _index_vectors() -> np.ndarray:
    """One random vector of length 1 per slot, with entries of -1, 0 and 1 before scaling."""
    signs = np.random.default_rng(11).integers(0, 6, (1 << SLOT_BITS, SIZE))
    ternary = np.where(signs == 0, -1.0, np.where(signs == 1, 1.0, 0.0)).astype(np.float32)
    return ternary / np.maximum(1e-6, np.linalg.norm(ternary, axis=1, keepdims=True))


def _slots(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        words, bounds = hash_words(texts, split_marks=True)
    return (words >> np.uint64(64 - SLOT_BITS)).astype(np.int64), bounds


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The context vectors of one task's texts, summed by slot."""
    index = _index_vectors()
    total = np.zeros_like(index)
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for part in batches_by_size(texts):
            slots, bounds = _slots(texts[part])
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            for step in range(1, WINDOW + 1):
                same = text[step:] == text[:-step]
                left, right = slots[:-step][same], slots[step:][same]
                for word, neighbour in ((left, right), (right, left)):
                    order = np.argsort(word, kind="stable")
                    found, first = np.unique(word[order], return_index=True)
                    if len(found):
                        total[found] += np.add.reduceat(index[neighbour[order]], first, axis=0)
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])


def pooled(texts: list[str | None], vectors: np.ndarray) -> np.ndarray:
    """One row of features per text: mean word vector, its two lengths, the share of repeated neighbours, the number of words (log)."""
    out = np.zeros((len(texts), vectors.shape[1] + 4), dtype=np.float32)
    for part in batches_by_size(texts, 500_000):
        slots, bounds = _slots(texts[part])
        counts = np.diff(bounds)
        full = np.flatnonzero(counts)
        if len(full):
            sums = np.add.reduceat(vectors[slots], bounds[:-1][full], axis=0)
            mean = sums / counts[full, None]
            lengths = [np.linalg.norm(half, axis=1) for half in (mean[:, :SIZE], mean[:, SIZE:])]
            again = np.append(slots[1:] == slots[:-1], False).astype(np.float32)
            again = np.add.reduceat(again, bounds[:-1][full]) / counts[full]
            out[part.start + full] = np.column_stack([mean, *lengths, again, np.log1p(counts[full])])
    return out


def _logits(model: QualityModel, features: np.ndarray) -> np.ndarray:
    w1, b1, w2, b2 = model.weights
    return (np.tanh(((features - model.centre) / model.scale) @ w1 + b1) @ w2 + b2)[:, 0]


def _train(features: np.ndarray, labels: np.ndarray, vectors: np.ndarray, seed: int = 3, steps: int = 7500) -> QualityModel:
    """Fit the network on four fifths of the rows and the temperature on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    check, fit = np.split(order, [len(order) // 5])
    model = QualityModel(vectors, features[fit].mean(axis=0), features[fit].std(axis=0) + 1e-6)
    x, y = (features[fit] - model.centre) / model.scale, labels[fit, None].astype(np.float64)
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, (HIDDEN, 1)), np.zeros(1)]
    first, second, t = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    while t < steps:
        mixed = rng.permutation(len(x))
        for a in range(0, len(x), 64):
            rows = mixed[a : a + 64]
            hidden = np.tanh(x[rows] @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-(hidden @ weights[2] + weights[3]))) - y[rows]) / len(rows)
            back = (error @ weights[2].T) * (1 - hidden**2)
            slopes = [x[rows].T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ error + 1e-4 * weights[2], error.sum(axis=0)]
            t += 1
            for w, g, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    model.weights = tuple(weights)
    if len(check):
        logits, sign = _logits(model, features[check]), 2 * labels[check] - 1
        choices = np.geomspace(0.25, 8, 41)
        model.temperature = float(choices[np.argmin([np.logaddexp(0, -sign * logits / c).mean() for c in choices])])
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000) -> QualityModel:
    """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad; null is ignored). The sample's texts stay on the
    executors; the driver gets word vectors of fixed size and one row of features
    per sampled document. Without labels every document scores 1, with one class
    only it scores that class.
    """
    labelled = labels.where("quality IN (0, 1)").select("doc_id", "quality")
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(8, "doc_id"))
    context = np.zeros((1 << SLOT_BITS, SIZE), dtype=np.float32)
    for (sums,) in sample.select("text").mapInArrow(_context_sums, "sums binary").toLocalIterator():
        context += np.frombuffer(sums, dtype=np.float32).reshape(context.shape)
    context /= np.maximum(1e-6, np.linalg.norm(context, axis=1, keepdims=True))
    vectors = np.hstack([context, _index_vectors()])
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pooled(batch.column("text").to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array([r.tobytes() for r in rows], pa.binary())],
                ["doc_id", "quality", "features"],
            )

    typed = sample.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text")
    rows = typed.mapInArrow(features, "doc_id bigint, quality int, features binary").collect()
    rows.sort(key=lambda r: (r.doc_id is not None, r.doc_id, r.quality, bytes(r.features)))
    found = {r.quality for r in rows}
    if len(found) < 2:
        return QualityModel(constant=float(found.pop()) if found else 1.0)
    table = np.stack([np.frombuffer(r.features, dtype=np.float32) for r in rows])
    return _train(table, np.array([r.quality for r in rows]), vectors)


def _scores(model: QualityModel, texts: list[str | None]) -> np.ndarray:
    if model.constant is not None:
        return np.full(len(texts), model.constant)
    return 1 / (1 + np.exp(-np.clip(_logits(model, pooled(texts, model.vectors)) / model.temperature, -500, 500)))


def good_documents(docs: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores ``least`` or more, with all columns. No row needs an id."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(shared.value, batch.column("text").to_pylist()) >= least))

    return docs.mapInArrow(select, docs.schema)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row of ``docs``, from its whole ``text`` alone.

    Null and empty texts are scored like a document without words. Repeated rows
    each keep their score; an empty input gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _scores(shared.value, batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id bigint, score double")
