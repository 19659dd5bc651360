"""Groups of near-duplicate documents by MinHash with tensored bands.

Two small collections of bands are computed per document. Every pair of a band
from the first and a band from the second forms the key of one hash table, so
64 tables of six hashes each need 48 hashes instead of 384. Documents that meet
in a table are candidates; a candidate pair is linked only after its full
shingle sets were compared.

Documents with the same words are one node from the start, so a large group of
copies costs as much as a single document. A table entry shared by many
different texts is worked off in rounds: one member is compared with all
others, then 16, 256 and so on. Pairs already in one component are skipped, and
so are pairs that can't be similar enough: each set has a signature of parity
bits, one per class of shingles, and two sets differ in at least as many
shingles as their signatures do in bits. No link is lost by either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierarchy_engine.llm.components import connected_components
from hierarchy_engine.llm.words import batches_by_size, hash_words, mix, powers
from hierarchy_engine.operators.ranking import rank_within_groups
from hierarchy_engine.workspace import materialize, materialize_observed

# Bands in each of the two collections, and hashes in a band. A pair of similarity 0.8 meets in some
# table with probability (1 - (1 - 0.8**3)**8)**2 = 0.994, a pair of 0.85 with 0.999.
BANDS, BAND_HASHES = 8, 3
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, 2 * BANDS * BAND_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Classes of shingles in a signature, 64 to a number.
CLASSES = 512
_STEP = np.uint64(0xD1342543DE82EF95)
_TEXT_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def shingle_sets(texts: list[str | None], width: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct ``width``-word shingles of each text as sorted hashes, and two keys of each word sequence."""
    words, bounds = hash_words(texts, lower=True)
    rolling = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for k in range(width):
        rolling = rolling * _STEP + words[k : k + len(rolling)]
    rolling = mix(rolling)
    sets, keys = [], np.zeros((len(texts), 2), dtype=np.uint64)
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        if b - a >= width:
            sets.append(np.unique(rolling[a : b - width + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for word in words[a:b]:
                whole = mix(np.array([whole * _STEP + word]))[0]
            sets.append(np.array([whole], dtype=np.uint64))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
        keys[i] = [np.sum(words[a:b] * powers(base, b - a)) + np.uint64(b - a) for base in _TEXT_BASES]
    return sets, keys


def _bands(sets: list[np.ndarray]) -> np.ndarray:
    """Both collections of bands for each non-empty set, one row per set."""
    everything = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    smallest = np.stack([np.minimum.reduceat(everything * f, starts) for f in _FACTORS], axis=1)
    bands = smallest.reshape(len(sets), 2 * BANDS, BAND_HASHES)
    value = np.zeros(bands.shape[:2], dtype=np.uint64)
    for k in range(BAND_HASHES):
        value = mix(value * _STEP + bands[:, :, k])
    return value


def _parities(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, whether it has an odd number of shingles of each class."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    cell = row * CLASSES + (np.concatenate(sets) % np.uint64(CLASSES)).astype(np.int64)
    odd = np.bincount(cell, minlength=len(sets) * CLASSES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _lists(values: np.ndarray, size: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, size), pa.int32()), pa.array(values))


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
                for part in batches_by_size(texts):
                    sets, keys = shingle_sets(texts[part], width)
                    full = np.array([len(s) > 0 for s in sets])
                    bands = np.zeros((len(sets), 2 * BANDS), dtype=np.uint64)
                    if full.any():
                        bands[full] = _bands([s for s in sets if len(s)])
                    yield pa.RecordBatch.from_pydict(
                        {
                            "doc_id": ids[part.start : part.stop],
                            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                            "key_1": pa.array(keys[:, 0].copy().view(np.int64)),
                            "key_2": pa.array(keys[:, 1].copy().view(np.int64)),
                            "bands": _lists(bands.reshape(-1).view(np.int64), 2 * BANDS),
                            "parity": _lists(_parities(sets), CLASSES // 64),
                        }
                    )

    schema = "doc_id bigint, n_shingles bigint, key_1 bigint, key_2 bigint, bands array<bigint>, parity array<bigint>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
                for part in batches_by_size(texts):
                    sets, _ = shingle_sets(texts[part], width)
                    ends = np.cumsum([0] + [len(s) for s in sets])
                    flat = pa.array(np.concatenate(sets).view(np.int64))
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)
                    yield pa.RecordBatch.from_pydict({"node": ids[part.start : part.stop], "shingles": lists})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(shingles, "node bigint, shingles array<bigint>")


def _table_entries(nodes: DataFrame) -> DataFrame:
    """Members of every table entry with two or more texts: ``entry``, ``node``, ``place`` and ``size``.

    Every text is in all tables, so only numbers travel here; the signatures stay with ``nodes``.
    """
    tables = (
        f"flatten(transform(sequence(0, {BANDS - 1}), i -> transform(sequence(0, {BANDS - 1}), "
        f"j -> xxhash64(i, j, bands[i], bands[j + {BANDS}]))))"
    )
    entries = nodes.select("node", F.explode(F.expr(tables)).alias("entry"))
    shared = entries.groupBy("entry").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = materialize(entries.join(shared, "entry"))
    # The text that others were made from meets most of them, so it comes first and saves comparisons among the others.
    met = members.groupBy("node").agg((-F.sum("size")).alias("_order"))
    return rank_within_groups(members.join(met, "node"), ["entry"], ["_order", "node"], "place", "_members").drop("_order", "_members")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity. The set of ``v`` travels; ``u``, which may be in many pairs, stays."""
    left = pairs.join(sets.select(F.col("node").alias("v"), F.col("shingles").alias("_v")), "v")
    both = left.join(sets.select(F.col("node").alias("u"), F.col("shingles").alias("_u")), "u")
    common = F.size(F.array_intersect("_u", "_v"))
    return both.where(100 * common >= percent * (F.size("_u") + F.size("_v") - common)).select("u", "v")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if their sets of ``width``-word shingles (A-Z lower-cased)
    have ``100 * intersection >= percent * union``. ``component_id`` is the smallest
    id reachable over links. A text with fewer words has its whole sequence as
    the one shingle. A null, empty or all-white text is linked with nothing.
    Rows that share an id count as one document with links of all their texts.
    Other columns are ignored; an empty input gives an empty result.
    """
    sketches = materialize(_sketches(docs, width))
    filled = sketches.where("n_shingles > 0")
    originals = filled.groupBy("key_1", "key_2").agg(F.min("doc_id").alias("node"))
    first = F.col("doc_id") == F.col("node")
    nodes = filled.join(originals, ["key_1", "key_2"]).where(first).select("node", "n_shingles", "bands", "parity")
    members, seen = materialize_observed(_table_entries(nodes), F.max("size").alias("largest"))
    largest = seen["largest"] or 0

    chosen = members.select(F.col("node").alias("doc_id")).distinct()
    signatures = materialize(nodes.select("node", "n_shingles", "parity").join(members.select("node"), "node", "left_semi")) if largest else None
    sets = materialize(_full_sets(docs.select("doc_id", "text").join(chosen, "doc_id", "left_semi"), width)) if largest else None
    links, labels, tested, centres = None, None, 0, 1
    while tested < largest - 1:
        current = members.where(F.col("size") > tested + 1).select("entry", "node", "place").join(signatures, "node")
        if labels is None:
            current = current.withColumn("component", F.col("node"))
        else:
            current = current.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
        centre = current.where(F.col("place").between(tested + 1, tested + centres)).select(
            "entry", *[F.col(c).alias(f"c_{c}") for c in ("node", "n_shingles", "parity", "place", "component")]
        )
        apart = (F.col("place") > F.col("c_place")) & (F.col("component") != F.col("c_component"))
        differ = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("c_parity")[i])) for i in range(CLASSES // 64))
        alike = (100 - percent) * (F.col("n_shingles") + F.col("c_n_shingles")) >= (100 + percent) * differ
        pairs = (
            current.join(centre, "entry")
            .where(apart & alike)
            .select(F.col("c_node").alias("u"), F.col("node").alias("v"))
            .distinct()
        )
        found, seen = materialize_observed(_links(pairs, sets, percent), F.count(F.lit(1)).alias("n"))
        if seen["n"]:
            links = found if links is None else links.union(found)
            labels = connected_components(links)
        tested, centres = tested + centres, centres * 16

    grouped = sketches.join(originals, ["key_1", "key_2"], "left").withColumn(
        "node", F.when(F.col("n_shingles") > 0, F.col("node")).otherwise(F.col("doc_id"))
    )
    if labels is not None:
        grouped = grouped.join(labels, "node", "left").withColumn("node", F.coalesce("component", "node"))
    return grouped.select(
        "doc_id",
        "n_shingles",
        F.col("node").alias("component_id"),
        F.col("node").eqNullSafe(F.col("doc_id")).alias("kept"),
    )
