"""Token ids of a corpus in a bit-packed file format with random access.

A token file is a Parquet data set whose rows are blocks. A block holds whole
documents in ascending ``doc_id`` order; every id takes the minimum number of
bits for the vocabulary. Columns:

* ``shard``, ``block``: the block's place in the corpus order
* ``bits``: bits per id; ``n_ids``: ids in the block
* ``doc_ids``, ``doc_ends``: the block's documents and where each one ends
* ``first_id``: ids in earlier blocks of the shard
* ``packed``: the ids, eight of them in every ``bits`` bytes

Because the width is fixed, id ``i`` of a block sits at bit ``i * bits``, so any
range can be unpacked without the ids before it. The Parquet writer commits
each file as a whole, so a lost executor leaves no partial blocks behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hierarchy_engine.llm.tokens import in_small_batches, piece_encoder

_BLOCK_SCHEMA = (
    "shard int, block int, bits int, n_ids int, first_id bigint, "
    "doc_ids array<bigint>, doc_ends array<int>, packed binary"
)
# A block is closed once it holds this many ids; a longer document has a block of its own.
BLOCK_IDS = 1 << 20


def bits_per_id(vocabulary_size: int) -> int:
    """The fewest bits that tell ``vocabulary_size`` ids apart."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Store each id in ``bits`` bits, lowest bits first; the last group is filled with zeros."""
    groups = -(-len(ids) // 8)
    padded = np.zeros(groups * 8, dtype=np.uint64)
    padded[: len(ids)] = ids
    columns = padded.reshape(groups, 8)
    out = np.zeros((groups, bits), dtype=np.uint8)
    for k in range(8):
        first, shift = divmod(k * bits, 8)
        value = columns[:, k] << np.uint64(shift)
        for j in range(-(-(shift + bits) // 8)):
            out[:, first + j] |= ((value >> np.uint64(8 * j)) & np.uint64(255)).astype(np.uint8)
    return out.tobytes()


def unpack(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` (exclusive) of a packed block, as uint32."""
    if end <= start:
        return np.zeros(0, dtype="<u4")
    low, high = start // 8, -(-end // 8)
    rows = np.frombuffer(packed, dtype=np.uint8, count=(high - low) * bits, offset=low * bits).reshape(-1, bits)
    out = np.empty((high - low, 8), dtype="<u4")
    mask = np.uint64((1 << bits) - 1)
    for k in range(8):
        first, shift = divmod(k * bits, 8)
        value = np.zeros(high - low, dtype=np.uint64)
        for j in range(-(-(shift + bits) // 8)):
            value |= rows[:, first + j].astype(np.uint64) << np.uint64(8 * j)
        out[:, k] = (value >> np.uint64(shift)) & mask
    return out.reshape(-1)[start - 8 * low : end - 8 * low]


def write_token_file(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, block_ids: int = BLOCK_IDS) -> None:
    """Encode ``docs`` (``doc_id``, ``text``; other columns are ignored) and write a token file at ``path``.

    ``end_id`` follows every document. A null or empty text gives ``end_id``
    alone. Repeated ids keep every row, ordered by text; a null id comes first.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_file)
        bits = bits_per_id(max(encoder.vocabulary_size, end_id + 1))
        end = np.array([end_id], dtype="<u4").tobytes()
        shard, block, before = TaskContext.get().partitionId(), 0, 0
        names: list[int | None] = []
        parts: list[bytes] = []
        held = 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), dtype="<u4")
            ends = np.cumsum([len(p) // 4 for p in parts])
            row = [shard, block, bits, len(ids), before, names, ends.tolist(), pack(ids, bits)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=columns)

        columns = ["shard", "block", "bits", "n_ids", "first_id", "doc_ids", "doc_ends", "packed"]
        types = [pa.int32()] * 4 + [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
        for batch in batches:
            rows = [batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()]
            for doc_ids, texts in in_small_batches(rows, rows[1]):
                for doc_id, ids in zip(doc_ids, encoder.encode(texts)):
                    names.append(doc_id)
                    parts.append(ids + end)
                    held += len(parts[-1]) // 4
                    if held >= block_ids:
                        yield close()
                        block, before, held, names, parts = block + 1, before + held, 0, [], []
        if names:
            yield close()

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(F.col("doc_id"))
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(blocks, _BLOCK_SCHEMA).write.parquet(path)


def _with_corpus_start(blocks: DataFrame) -> DataFrame:
    """Blocks with ``start``: the ids of all earlier blocks. There is one row per shard to add up."""
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_before"))
    return blocks.join(F.broadcast(offsets), "shard").withColumn("start", F.col("_before") + F.col("first_id"))


def read_documents(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document of a token file: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum covers the
    ids as little-endian uint32. ``with_ids`` adds the ids themselves.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["packed"], row["bits"], 0, row["n_ids"])
                ends = np.array(row["doc_ends"], dtype=np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                data = memoryview(ids.tobytes())
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                out = {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(starts + row["start"], pa.int64()),
                    "n_tokens": pa.array(ends - starts, pa.int64()),
                    "ids_crc32": pa.array(sums, pa.int64()),
                }
                if with_ids:
                    out["ids"] = pa.ListArray.from_arrays(
                        pa.array(np.append(starts, row["n_ids"]), pa.int32()), pa.array(ids.astype(np.int32))
                    )
                yield pa.RecordBatch.from_pydict(out)

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    blocks = _with_corpus_start(spark.read.parquet(path))
    return blocks.select("bits", "n_ids", "start", "doc_ids", "doc_ends", "packed").mapInArrow(documents, schema)


def read_range(spark: SparkSession, path: str, start: int, length: int) -> np.ndarray:
    """Ids ``start`` to ``start + length`` of the corpus; only the blocks that hold them are unpacked."""
    blocks = _with_corpus_start(spark.read.parquet(path))
    rows = (
        blocks.where((F.col("start") < start + length) & (F.col("start") + F.col("n_ids") > start))
        .select("start", "bits", "n_ids", "packed")
        .orderBy("start")
        .collect()
    )
    found = [
        unpack(bytes(r.packed), r.bits, max(0, start - r.start), min(r.n_ids, start + length - r.start)) for r in rows
    ]
    return np.concatenate(found) if found else np.zeros(0, dtype="<u4")
