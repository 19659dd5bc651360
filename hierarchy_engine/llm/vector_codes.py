"""Short codes for vectors: one codebook entry for each part of a vector.

Vectors are cut into equal parts. Each part position has a codebook of up to 256
entries, fitted to all vectors in rounds: every part is assigned to its nearest
entry, then every entry becomes the mean of its parts. A vector's code is the
number of the nearest entry in each part, one byte each.

The nearest entry is found by Orchard's search. Every entry keeps a list of all
entries by their distance from it. A part walks along the list of the best entry
it knows and changes to the list of a better one as soon as it meets it. It stops
where the list is further from its entry than twice the part is, since nothing
beyond can be nearer to the part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierarchy_engine.llm.nearest import whole_numbers
from hierarchy_engine.workspace import materialize

# Numbers are exact as floats while sums of squares stay below 2**53.
_EXACT = 1 << 22
# Entries of a list looked at together, and vectors searched together, which bounds the memory of a task.
_STEP, _ROWS = 128, 32_768


@dataclass
class Codebook:
    """Entries of one part position; row ``i`` of ``order`` and ``gaps`` is the list of entry ``i``: others by squared distance."""

    entries: np.ndarray
    order: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, entries: np.ndarray) -> Codebook:
        apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        order = np.argsort(apart, axis=1, kind="stable")
        return cls(entries, order, np.take_along_axis(apart, order, axis=1))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point (ties to the lower number) and its squared distance, all whole numbers."""
        exact = max(np.abs(points).max(initial=0), np.abs(self.entries).max(initial=0)) < _EXACT
        kind = np.float64 if exact else np.int64
        points, entries = points.astype(kind), self.entries.astype(kind)
        length, lengths = (points**2).sum(axis=1), (entries**2).sum(axis=1)
        best = np.zeros(len(points), dtype=np.int64)
        distance = length - 2 * (points @ entries[0]) + lengths[0]
        seen = np.zeros((len(points), len(entries)), dtype=bool)
        searching = np.arange(len(points))
        while len(searching):
            # Points with the same best entry walk along its list together.
            searching = searching[np.argsort(best[searching], kind="stable")]
            groups = np.split(searching, np.flatnonzero(np.diff(best[searching])) + 1)
            moved = []
            for rows in groups:
                entry = best[rows[0]]
                for at in range(0, len(entries), _STEP):
                    rows = rows[self.gaps[entry, at] <= 4 * distance[rows]]
                    if not len(rows):
                        break
                    listed = np.sort(self.order[entry, at : at + _STEP])
                    listed = listed[~seen[rows][:, listed].all(axis=0)]
                    if not len(listed):
                        continue
                    seen[np.ix_(rows, listed)] = True
                    found = length[rows, None] - 2 * (points[rows] @ entries[listed].T) + lengths[listed]
                    first = found.argmin(axis=1)
                    near, number = found[np.arange(len(rows)), first], listed[first]
                    better = (near < distance[rows]) | ((near == distance[rows]) & (number < entry))
                    best[rows[better]], distance[rows[better]] = number[better], near[better]
                    moved.append(rows[better])
                    rows = rows[~better]
            searching = np.concatenate(moved) if moved else searching[:0]
        return best, distance.astype(np.int64)


def _parts(column: pa.Array, n_parts: int) -> np.ndarray:
    """Vectors as an array of rows, parts and components."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), n_parts, -1)


def _searched(batches: Iterator[pa.RecordBatch], books: list[Codebook]):
    """Batches of bounded size with their parts, codes and squared distances."""
    for whole in batches:
        for at in range(0, len(whole), _ROWS):
            batch = whole.slice(at, _ROWS)
            parts = _parts(batch.column("vector"), len(books))
            found = [book.nearest(parts[:, p]) for p, book in enumerate(books)]
            yield batch, parts, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _improved(rows: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means of the parts assigned to them; unused entries stay.

    Each task adds up its own parts; Spark adds the sums of all tasks, and only one number per component reaches the driver.
    """
    shared = rows.sparkSession.sparkContext.broadcast([Codebook.of(e) for e in entries])
    n_parts, n_entries, width = entries.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_parts, n_entries, width + 1), dtype=np.int64)
        for _, parts, codes, _ in _searched(batches, shared.value):
            for p in range(n_parts):
                order = np.argsort(codes[:, p], kind="stable")
                used, first = np.unique(codes[order, p], return_index=True)
                total[p, used, :width] += np.add.reduceat(parts[order, p], first, axis=0)
                total[p, used, width] += np.diff(np.append(first, len(order)))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.reshape(-1)[cells])], ["cell", "total"])

    sums = np.zeros(n_parts * n_entries * (width + 1), dtype=np.int64)
    for cell, total in rows.select("vector").mapInArrow(add, "cell bigint, total bigint").groupBy("cell").agg(F.sum("total")).collect():
        sums[cell] = total
    sums = sums.reshape(n_parts, n_entries, width + 1)
    count = sums[:, :, width:]
    return np.where(count > 0, sums[:, :, :width] // np.maximum(count, 1), entries)


def compress_vectors(
    vectors: DataFrame, n_parts: int = 4, n_entries: int = 256, n_rounds: int = 4, factor: int = 1024
) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (``vec_id``, ``embedding``, ``label``), and the codebooks by part, entry and component.

    Components count as ``floor(factor * x)``. The rows with the ``n_entries``
    smallest ids are the first entries; ``n_rounds`` rounds fit them to all rows.
    The codes have ``vec_id``, ``label``, ``code`` (one byte per part) and
    ``error``, the sum of squared distances between the parts and their entries.

    Rows whose vector is null or empty or holds a null or non-finite component are left
    out. Repeated rows each count and keep their code. All vectors must have the
    same number of components, a multiple of ``n_parts``; other columns are
    ignored. An empty input gives no codes and codebooks without entries.
    """
    if not 0 < n_entries <= 256:
        raise ValueError("a code has one byte per part, so a codebook has 1 to 256 entries")
    whole = vectors.select(F.col("vec_id").cast("long"), "label", whole_numbers(F.col("embedding"), factor).alias("vector"))
    rows = materialize(whole.where("size(vector) > 0"))
    first = rows.orderBy("vec_id", "vector").select("vector").limit(n_entries).collect()
    schema = f"vec_id bigint, label {rows.schema['label'].dataType.simpleString()}, code binary, error bigint"
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((n_parts, 0, 0), dtype=np.int64)
    sizes = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if sizes[0] != sizes[1] or sizes[0] % n_parts:
        raise ValueError(f"vectors have {sizes[0]} to {sizes[1]} components; all need the same number, a multiple of {n_parts}")

    entries = np.array([r.vector for r in first], dtype=np.int64).reshape(len(first), n_parts, -1).transpose(1, 0, 2)
    for _ in range(n_rounds):
        entries = _improved(rows, entries)
    shared = vectors.sparkSession.sparkContext.broadcast([Codebook.of(e) for e in entries])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, codes, distances in _searched(batches, shared.value):
            code = pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary())
            columns = [batch.column("vec_id"), batch.column("label"), code, pa.array(distances.sum(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    return rows.mapInArrow(encode, schema), entries


def restore_vectors(codes: DataFrame, entries: np.ndarray, factor: int = 1024) -> DataFrame:
    """``vec_id`` and the approximate ``embedding`` of every row of ``codes``: the entries that its code names."""
    shared = codes.sparkSession.sparkContext.broadcast(entries)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_parts, _, width = shared.value.shape
        for batch in batches:
            numbers = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, n_parts)
            flat = shared.value[np.arange(n_parts), numbers].reshape(-1) / factor
            ends = np.arange(0, len(flat) + 1, n_parts * width) if len(flat) else np.zeros(1)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), lists], ["vec_id", "embedding"])

    return codes.select("vec_id", "code").mapInArrow(decode, "vec_id bigint, embedding array<double>")
