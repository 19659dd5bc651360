"""Batches of similar length: bucket bounds chosen to waste the least padding.

Documents are cut into sequences of at most ``max_length`` tokens. The counts of
all sequence lengths form one histogram of at most ``max_length`` rows; a dynamic
programme over it finds the ``n_buckets`` upper bounds with the least total
padding. Inside each bucket, sequences in a mixed but repeatable order fill
batches of ``budget // bucket length`` rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hierarchy_engine.llm.tokens import in_small_batches, piece_encoder
from hierarchy_engine.operators.ranking import rank_within_groups
from hierarchy_engine.workspace import materialize


def token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row; an end token is counted, so an empty or null text has one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_file)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            sizes = [len(ids) // 4 + 1 for (part,) in in_small_batches([texts], texts) for ids in encoder.encode(part)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id bigint, n_tokens bigint")


def bucket_bounds(lengths: np.ndarray, counts: np.ndarray, n_buckets: int) -> list[int]:
    """Upper bounds of at most ``n_buckets`` buckets with the least total padding.

    ``lengths`` are distinct and ascending. Padding a run of lengths up to its
    last one costs ``last * rows - tokens``; fewer lengths than buckets give one
    bucket each. Among equal costs the earliest cut wins.
    """
    n = len(lengths)
    rows = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    tokens = np.concatenate([[0], np.cumsum(lengths * counts)]).astype(np.float64)
    best = np.full(n + 1, np.inf)
    best[0] = 0.0
    cuts = []
    for _ in range(min(n_buckets, n)):
        new, cut = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64)
        for j in range(1, n + 1):
            cost = best[:j] + lengths[j - 1] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j])
            cut[j] = np.argmin(cost)
            new[j] = cost[cut[j]]
        best = new
        cuts.append(cut)
    bounds, j = [], n
    for cut in reversed(cuts):
        bounds.append(int(lengths[j - 1]))
        j = cut[j]
    return bounds[::-1]


def _bound_of(length: Column, bounds: list[int]) -> Column:
    """The smallest bound that is not below ``length``."""
    found = F.lit(bounds[-1])
    for bound in reversed(bounds[:-1]):
        found = F.when(length <= bound, F.lit(bound)).otherwise(found)
    return found


def pack_by_length(lengths: DataFrame, max_length: int, n_buckets: int, token_budget: int) -> DataFrame:
    """Assign every sequence of ``lengths`` (``doc_id``, ``n_tokens``) to a batch.

    Returns ``doc_id``, ``piece`` (from 0), ``first_token``, ``n_tokens`` of the
    piece, ``bucket_length`` and ``batch`` (from 0 inside its bucket). A document
    longer than ``max_length`` gives several pieces that cover it whole; rows
    without tokens give none. Equal ids are kept apart by ``copy``, which counts
    repeated rows of one id and length from 0. An empty input gives an empty result.
    """
    if token_budget < max_length:
        raise ValueError(f"A batch of {token_budget} tokens can't hold a sequence of {max_length}")
    last = F.floor((F.col("n_tokens") - 1) / max_length)
    copies = lengths.where(F.col("n_tokens") > 0).groupBy("doc_id", "n_tokens").count()
    pieces = materialize(
        copies.select("doc_id", "n_tokens", F.explode(F.sequence(F.lit(0), (F.col("count") - 1).cast("int"))).alias("copy"))
        .select("doc_id", "copy", F.col("n_tokens").alias("_all"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece"))
        .select(
            "doc_id",
            "copy",
            "piece",
            (F.col("piece") * max_length).alias("first_token"),
            F.least(F.lit(max_length), F.col("_all") - F.col("piece") * max_length).cast("long").alias("n_tokens"),
            F.xxhash64("doc_id", "_all", "copy", "piece").alias("_mix"),
        )
    )
    # At most max_length rows reach the driver.
    histogram = pieces.groupBy("n_tokens").count().orderBy("n_tokens").collect()
    if not histogram:
        return pieces.select(
            "doc_id", "copy", "piece", "first_token", "n_tokens", F.lit(0).alias("bucket_length"), F.lit(0).cast("long").alias("batch")
        )
    bounds = bucket_bounds(np.array([r[0] for r in histogram]), np.array([r[1] for r in histogram]), n_buckets)
    bucketed = pieces.withColumn("bucket_length", _bound_of(F.col("n_tokens"), bounds))
    ranked = rank_within_groups(bucketed, ["bucket_length"], ["_mix", "doc_id", "copy", "first_token", "n_tokens"], "_rank", "_size")
    per_batch = F.floor(F.lit(token_budget) / F.col("bucket_length"))
    return ranked.select(
        "doc_id",
        "copy",
        "piece",
        "first_token",
        "n_tokens",
        "bucket_length",
        F.floor((F.col("_rank") - 1) / per_batch).alias("batch"),
    )
