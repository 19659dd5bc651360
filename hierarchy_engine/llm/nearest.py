"""Exact top-k search by inner product as a Voronoi join.

Queries and data are grouped by their nearest pivot. A summary of each group
(its size and its radius around the pivot) bounds every inner product between a
query group and a data group. A data group is sent to a query group only if its
upper bound reaches the score that ``k`` rows are sure to reach. Groups travel
in blocks of bounded size, so a group of any size is shared out over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hierarchy_engine.workspace import materialize

# Vectors in one block.
BLOCK_ROWS = 4096


def whole_numbers(vector: Column, factor: int) -> Column:
    """``floor(factor * x)`` of each component; null if the vector or a component is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("long")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    out = np.zeros((len(column), width), dtype=np.int64)
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.repeat(np.arange(len(column)), sizes)
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
    return out


def _grouped(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Rows with the ``cell`` of their nearest pivot and the ``distance`` to it."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("vector"), pivots.shape[1]).astype(np.float64)
            apart = np.linalg.norm(points[:, None, :] - pivots[None, :, :], axis=2) if len(points) else np.zeros((0, 1))
            cell = apart.argmin(axis=1) if len(points) else np.zeros(0)
            columns = [*batch.columns, pa.array(cell, pa.int32()), pa.array(apart.min(axis=1), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "is_query", "vector", "cell", "distance"])

    schema = "vec_id bigint, is_query boolean, vector array<bigint>, cell int, distance double"
    return rows.mapInArrow(nearest, schema)


def needed_cells(pivots: np.ndarray, sizes: np.ndarray, radii: np.ndarray, query_radii: np.ndarray, k: int) -> list[tuple[int, int]]:
    """Pairs of query cell and data cell that can hold one of the ``k`` best scores.

    For ``q = c + d`` and ``x = p + e`` the product differs from ``c . p`` by at
    most ``|d||p| + |c||e| + |d||e|``. ``query_radii`` is below 0 for cells
    without queries. One more row than ``k`` is asked for, as a query may be its own best.
    """
    norms, pairs = np.linalg.norm(pivots, axis=1), []
    for cell in np.flatnonzero(query_radii >= 0):
        slack = query_radii[cell] * norms + norms[cell] * radii + query_radii[cell] * radii
        middle = pivots @ pivots[cell]
        slack = slack + 1e-9 * (np.abs(middle) + slack) + 1
        low = np.where(sizes > 0, middle - slack, -np.inf)
        order = np.argsort(-low)
        enough = np.flatnonzero(np.cumsum(sizes[order]) > k)
        sure = low[order[enough[0]]] if len(enough) else -np.inf
        pairs += [(int(cell), int(d)) for d in np.flatnonzero((sizes > 0) & (middle + slack >= sure))]
    return pairs


def _blocks(rows: DataFrame, width: int) -> DataFrame:
    """Vectors of one cell packed into rows of at most ``BLOCK_ROWS``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            ids, points = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"), width)
            for cell in np.unique(cells):
                chosen = np.flatnonzero(cells == cell)
                for a in range(0, len(chosen), BLOCK_ROWS):
                    part = chosen[a : a + BLOCK_ROWS]
                    row = [[int(cell)], [ids[part].astype(np.int64).tobytes()], [points[part].tobytes()]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(v, t) for v, t in zip(row, (pa.int32(), pa.binary(), pa.binary()))], ["cell", "ids", "points"]
                    )

    spread = rows.select("vec_id", "vector", "cell").repartitionByRange("cell", "vec_id").sortWithinPartitions("cell", "vec_id")
    return spread.mapInArrow(pack, "cell int, ids binary, points binary")


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, points: np.ndarray, k: int):
    """The ``k`` best rows of a block for each query: query ids, row ids and scores."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(points).max(initial=0)) * queries.shape[1]
    if largest < 2**53:  # whole numbers are exact in float64 up to here
        scores = (queries.astype(np.float64) @ points.astype(np.float64).T).astype(np.int64)
    else:
        scores = queries @ points.T
    out = []
    for query, row in zip(query_ids, scores):
        others = np.flatnonzero(ids != query)
        row = row[others]
        if len(row) > k:
            close = np.flatnonzero(row >= np.partition(row, len(row) - k)[len(row) - k])
            others, row = others[close], row[close]
        best = np.lexsort((ids[others], -row))[:k]
        out.append((np.full(len(best), query), ids[others[best]], row[best]))
    return [np.concatenate(c) for c in zip(*out)]


def top_k_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 10, factor: int = 1024, n_pivots: int = 16) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best rows for every query row.

    ``vectors`` has ``vec_id`` and ``embedding``; components become whole
    numbers by ``floor(factor * x)``. Ties go to the smaller id; fewer than ``k``
    other rows are all returned. Vectors that are null, or hold a null or
    non-finite component, take no part. Missing trailing components count as
    0. Rows that share an id are never each other's result; equal rows count once.
    """
    spark = vectors.sparkSession
    schema = "query_id bigint, rank int, vec_id bigint, score bigint"
    rows = materialize(
        vectors.select(
            F.col("vec_id").cast("long"), F.coalesce(is_query, F.lit(False)).alias("is_query"), whole_numbers(F.col("embedding"), factor).alias("vector")
        )
        .where("vector IS NOT NULL")
        .groupBy("vec_id", "vector")
        .agg(F.max("is_query").alias("is_query"))
        .select("vec_id", "is_query", "vector")
    )
    width = rows.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return spark.createDataFrame([], schema)
    chosen = rows.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).collect()
    pivots = np.array([[*r.vector, *[0] * (width - len(r.vector))] for r in chosen], dtype=np.float64)
    grouped = materialize(_grouped(rows, pivots))
    sizes, radii, query_radii = np.zeros(len(pivots)), np.zeros(len(pivots)), np.full(len(pivots), -1.0)
    summary = grouped.groupBy("cell").agg(F.count(F.lit(1)), F.max("distance"), F.max(F.when(F.col("is_query"), F.col("distance"))))
    for cell, size, radius, query_radius in summary.collect():
        sizes[cell], radii[cell], query_radii[cell] = size, radius, -1.0 if query_radius is None else query_radius
    pairs = needed_cells(pivots, sizes, radii, query_radii, k)
    if not pairs:
        return spark.createDataFrame([], schema)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sides = [np.frombuffer(row[c], dtype=np.int64) for c in ("query_ids", "queries", "ids", "points")]
                found = best_of_block(sides[0], sides[1].reshape(-1, width), sides[2], sides[3].reshape(-1, width), k)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

    queries = _blocks(grouped.where("is_query"), width).select(F.col("cell").alias("query_cell"), F.col("ids").alias("query_ids"), F.col("points").alias("queries"))
    wanted = F.broadcast(spark.createDataFrame(pairs, "query_cell int, cell int"))
    meetings = queries.join(wanted, "query_cell").join(_blocks(grouped, width), "cell")
    local = meetings.select("query_ids", "queries", "ids", "points").mapInArrow(solve, "query_id bigint, vec_id bigint, score bigint")
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return local.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
