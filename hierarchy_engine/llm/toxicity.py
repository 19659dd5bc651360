"""A toxicity classifier: logistic regression over hashed words, trained by FTRL-proximal.

A text is the set of its words, their stems, its pairs of neighbours and its pairs with one word
skipped, each hashed to one of a fixed number of weights. Training looks at one
labelled text after the other. Every weight has a learning rate of its own, which
falls with the gradients it has seen, and stays at zero until its gradients
outweigh a threshold. So few weights are left, and they are sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierarchy_engine.llm.words import batches_by_size, hash_words, mix

SLOT_BITS = 20
# Bytes of a word that count as a stem.
_STEMS = (4, 6)
_KINDS = np.random.default_rng(17).integers(1, 1 << 63, 6, dtype=np.uint64) | np.uint64(1)
# Learning rate, its damping, the threshold of a weight, and passes over the sample.
RATE, DAMPING, THRESHOLD, PASSES = 0.5, 1.0, 3.0, 4


@dataclass
class ToxicityModel:
    """Weights that aren't zero by slot, and the log-odds of a text without any of them."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def _features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The slots of all words, stems and word pairs, and the text that each is from; slots may repeat."""
    with np.errstate(over="ignore"):
        words, bounds = hash_words(texts, lower=True, split_marks=True)
        text = np.repeat(np.arange(len(texts)), np.diff(bounds))
        hashes, owners = [words], [text]
        for kind, cut in zip(_KINDS, _STEMS):
            hashes.append(mix(hash_words(texts, lower=True, split_marks=True, cut=cut)[0] + kind))
            owners.append(text)
        for kind, step in zip(_KINDS[len(_STEMS) :], (1, 2)):
            together = text[step:] == text[:-step]
            hashes.append(mix(words[:-step][together] * kind + words[step:][together]))
            owners.append(text[step:][together])
    return (np.concatenate(hashes) >> np.uint64(64 - SLOT_BITS)).astype(np.int64), np.concatenate(owners)


def _distinct(slots: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each slot of a text once, in the order of the texts."""
    both = np.unique((text << SLOT_BITS) | slots)
    return both & ((1 << SLOT_BITS) - 1), both >> SLOT_BITS


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    over = np.maximum(np.abs(z) - THRESHOLD, 0.0)
    return -np.sign(z) * over * RATE / (DAMPING + np.sqrt(n))


def _probability(log_odds: np.ndarray | float) -> np.ndarray | float:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))


def train_ftrl(texts: list[np.ndarray], labels: np.ndarray, seed: int = 5) -> ToxicityModel:
    """Fit the weights to texts given as arrays of distinct slots, and their labels (0 or 1)."""
    # For each weight, the gradients it has seen less the moves already made for them, and their squares.
    z, n, bias = np.zeros(1 << SLOT_BITS), np.zeros(1 << SLOT_BITS), 0.0
    rng = np.random.default_rng(seed)
    for _ in range(PASSES):
        for i in rng.permutation(len(texts)):
            slots = texts[i]
            weights, squares = _weights(z[slots], n[slots]), n[slots]
            slope = _probability(weights.sum() + bias) - labels[i]
            grown = squares + slope * slope
            z[slots] += slope - (np.sqrt(grown) - np.sqrt(squares)) / RATE * weights
            n[slots] = grown
            bias -= 0.05 * slope
    weights = _weights(z, n)
    used = np.flatnonzero(weights)
    return ToxicityModel(used, weights[used], bias)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000) -> ToxicityModel:
    """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``
    (1 or 0; null is ignored). Tasks turn the whole texts into slots. One task trains on the slots of
    the sample, and the driver gets the weights that aren't zero. Without
    labels no document is toxic.
    """
    labelled = labels.where("toxic IN (0, 1)").select("doc_id", "toxic")
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"), "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in batches_by_size(texts):
                slots, text = _distinct(*_features(texts[part]))
                ends = np.searchsorted(text, np.arange(part.stop - part.start + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(slots, pa.int32()))
                rows = slice(part.start, part.stop)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[rows], batch.column("toxic")[rows], lists], ["doc_id", "toxic", "slots"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            column = batch.column("slots")
            texts += np.split(column.flatten().to_numpy(), (column.offsets.to_numpy()[1:-1] - column.offsets[0].as_py()))[: len(batch)]
            labels += batch.column("toxic").to_pylist()
        if texts:
            model = train_ftrl(texts, np.array(labels))
            slots, weights = np.append(model.slots, -1), np.append(model.weights, model.bias)
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(weights)], ["slot", "weight"])

    ordered = sample.mapInArrow(features, "doc_id bigint, toxic int, slots array<int>").repartition(1)
    rows = ordered.sortWithinPartitions("doc_id", "toxic", "slots").mapInArrow(train, "slot bigint, weight double").collect()
    found = {slot: weight for slot, weight in rows}
    bias = found.pop(-1, -np.inf)
    return ToxicityModel(np.array(list(found), dtype=np.int64), np.array(list(found.values()), dtype=np.float64), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) for every row of ``docs``, from its whole ``text`` alone.

    Null and empty texts score as a text without any known word. Repeated rows
    each keep their score, other columns are ignored, and an empty input gives an
    empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << SLOT_BITS)
        weights[shared.value.slots] = shared.value.weights
        for batch in batches:
            texts = batch.column("text").to_pylist()
            log_odds = np.full(len(texts), shared.value.bias)
            for part in batches_by_size(texts):
                slots, text = _features(texts[part])
                known = np.flatnonzero(weights[slots])
                slots, text = _distinct(slots[known], text[known])
                log_odds[part] += np.bincount(text, weights[slots], part.stop - part.start)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_probability(log_odds))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id bigint, score double")
