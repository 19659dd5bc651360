"""Vector codes against a search of all entries, on small rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from hierarchy_engine.llm import queries
from hierarchy_engine.llm.vector_codes import Codebook, compress_vectors, restore_vectors


def all_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((points[:, None] - entries[None]) ** 2).sum(axis=2)


@pytest.mark.parametrize("spread, size", [(3, 4), (1000, 16), (1 << 24, 2)])
def test_search_finds_the_nearest_entry_and_the_first_of_equals(spread, size):
    rng = np.random.default_rng(spread)
    entries = rng.integers(-spread, spread, (200, size))
    points = np.concatenate([rng.integers(-spread, spread, (500, size)), entries])
    distances = all_distances(points, entries)
    found, distance = Codebook.of(entries).nearest(points)
    assert (found == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def brute_force(vectors: dict[int, np.ndarray], n_entries: int) -> tuple[dict[int, tuple[bytes, int]], np.ndarray]:
    ids = sorted(vectors)
    parts = np.array([np.floor(vectors[k] * 1024) for k in ids], dtype=np.int64).reshape(len(ids), 4, -1)
    books = [parts[:n_entries, p].copy() for p in range(4)]
    for _ in range(4):
        for p, book in enumerate(books):
            nearest = all_distances(parts[:, p], book).argmin(axis=1)
            for e in set(nearest.tolist()):
                mine = parts[nearest == e, p]
                book[e] = mine.sum(axis=0) // len(mine)
    final = [all_distances(parts[:, p], book) for p, book in enumerate(books)]
    codes = np.stack([d.argmin(axis=1) for d in final], axis=1).astype(np.uint8)
    errors = sum(d.min(axis=1) for d in final)
    return {k: (codes[i].tobytes(), int(errors[i])) for i, k in enumerate(ids)}, np.array(books)


def test_codes_match_brute_force_and_restore_the_vectors(spark, tmp_path):
    points = np.random.default_rng(1).normal(size=(400, 8))
    points[7] = points[3]
    rows = [(k, p.tolist(), k % 3 or None, "x") for k, p in enumerate(points)]
    odd = [(900, None, 1, "x"), (901, [None] * 8, 1, "x"), (902, [float("inf")] * 8, 1, "x"), (903, [float("nan")] * 8, None, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int, code string")
    expected, books = brute_force(dict(enumerate(points)), 64)
    codes, entries = compress_vectors(table, n_entries=64)
    assert {r.vec_id: (bytes(r.code), r.error) for r in codes.collect()} == expected
    assert (entries == books).all()
    restored = {r.vec_id: np.array(r.embedding) for r in restore_vectors(codes, entries).collect()}
    assert all((np.floor(points[k] * 1024) / 1024 - restored[k]) @ (np.floor(points[k] * 1024) / 1024 - restored[k]) * 1024**2 == pytest.approx(e) for k, (_, e) in expected.items())

    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected, _ = brute_force(dict(enumerate(points)), 256)
    got = queries.compressed_embeddings(spark, str(tmp_path)).collect()
    assert {r.vec_id: (bytes.fromhex(r.code), r.error) for r in got} == expected
    totals = {label: sum(expected[k][1] for k in expected if k % 3 == label) for label in range(3)}
    assert all(r.label_error == totals[r.vec_id % 3] for r in got)


def test_empty_short_and_uneven_tables(spark):
    schema = "vec_id bigint, embedding array<float>, label int"
    codes, entries = compress_vectors(spark.createDataFrame([], schema))
    assert codes.count() == 0 and entries.size == 0
    codes, _ = compress_vectors(spark.createDataFrame([(4, [0.5] * 4, None), (4, [0.5] * 4, None)], schema))
    assert [(r.vec_id, bytes(r.code), r.error) for r in codes.collect()] == [(4, b"\0\0\0\0", 0)] * 2
    with pytest.raises(ValueError, match="4 to 8 components"):
        compress_vectors(spark.createDataFrame([(1, [0.5] * 4, None), (2, [0.5] * 8, None)], schema))
