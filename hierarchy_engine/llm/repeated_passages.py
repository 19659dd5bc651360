"""Remove passages of many words that already occur earlier in the corpus.

A passage is found by its windows of ``width`` words. Three steps lead to them:

1. Every window has an anchor, the smallest hash among the short runs of words in
   it. Equal windows have equal anchors, so only neighbourhoods of anchors that
   occur twice or more can hold a repeat. Neighbouring windows share an anchor and
   make one segment.
2. Segments travel to the shard that owns their anchor. An anchor with more
   segments than a shard should hold is spread by the hashes of its windows.
3. Each shard builds a compressed full-text index over its different segments and
   searches it for every window. All but the earliest place of a window are repeats.

A segment that repeats within its batch of documents is settled before the
shuffle, so a passage that a large share of all documents hold arrives once per
batch, not once per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierarchy_engine.llm.fm_index import FmIndex
from hierarchy_engine.llm.words import batches_by_size, hash_words, mix, powers
from hierarchy_engine.operators.ranking import global_rank
from hierarchy_engine.operators.salting import N_SALT, salted_join
from hierarchy_engine.workspace import materialize_observed

_STEP = 0xD1342543DE82EF95
_INVERSE = pow(_STEP, -1, 1 << 64)
# Segments that one index should hold, which bounds the memory of a task.
SHARD_SEGMENTS = 20_000
# Characters of text cut into segments together: each such part sends one block to a shard, so larger parts mean fewer blocks.
PART_CHARACTERS = 5_000_000
_RUNS = "doc_id bigint, anchor bigint, place bigint"
_BLOCKS = "shard bigint, docs binary, counts binary, gaps binary, lengths binary, words binary"
_REPEATS = "doc_id bigint, starts binary"


def _planes(values: np.ndarray) -> bytes:
    """Whole numbers below 2**32 with equal bytes side by side, which compress well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4")[:, 0].astype(np.int64)


def _six_bytes(hashes: np.ndarray) -> bytes:
    """The lower 48 bits of each hash: windows that differ in a single word still look equal once in 2**48 pairs only."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _from_six_bytes(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.view("<u8")[:, 0]


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``first[i]``, ``first[i] + 1`` and so on, ``count[i]`` numbers for each ``i``."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def _block(
    shard: int, doc: np.ndarray, start: np.ndarray, length: np.ndarray | None = None, words: np.ndarray | None = None
) -> list:
    """One row of segments in order of document and position; without words they are windows known to repeat."""
    first = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
    gaps = np.diff(start, prepend=0)
    gaps[first] = start[first]
    counts = np.diff(np.append(first, len(doc)))
    row = [shard, doc[first].astype("<i8").tobytes(), _planes(counts), _planes(gaps)]
    return row + ([None, None] if words is None else [_planes(length), _six_bytes(words)])


def _batch(blocks: list[list]) -> pa.RecordBatch:
    types = [pa.int64()] + [pa.binary()] * 5
    return pa.RecordBatch.from_arrays(
        [pa.array(column, t) for column, t in zip(zip(*blocks), types)],
        ["shard", "docs", "counts", "gaps", "lengths", "words"],
    )


def _places(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Documents and positions of a block."""
    counts, gaps = _from_planes(row["counts"]), _from_planes(row["gaps"])
    total = np.cumsum(gaps)
    first = np.cumsum(counts) - counts
    return np.repeat(np.frombuffer(row["docs"], "<i8"), counts), total - np.repeat(total[first] - gaps[first], counts)


def _range_hashes(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the words from each ``start`` to its ``end``."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(_STEP, len(words)))])
    return mix((sums[end] - sums[start]) * powers(_INVERSE, len(words))[start] + (end - start).astype(np.uint64))


def _later_ones(key: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether each place has an equal key in an earlier document or at an earlier position."""
    order = np.lexsort((start, doc, key))
    again = np.zeros(len(key), dtype=bool)
    again[order[1:]] = key[order[1:]] == key[order[:-1]]
    return again


def _anchors(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window its anchor, and the position where that first occurs in the window."""
    n, short = len(words) - width + 1, max(1, width * 3 // 10)
    at = np.arange(len(words) - short + 1)
    # 48 bits: anchors that collide only bring more candidates.
    hashes = _range_hashes(words, at, at + short) >> np.uint64(16)
    anchor, place = hashes[:n].copy(), at[:n].copy()
    for k in range(1, width - short + 1):
        less = hashes[k : k + n] < anchor
        np.copyto(anchor, hashes[k : k + n], where=less)
        np.copyto(place, at[k : k + n], where=less)
    return anchor, place


def _anchor_runs(docs: DataFrame, width: int) -> DataFrame:
    """Runs of neighbouring windows with one ``anchor``; ``place`` is the first one's position times ``width`` plus their number."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                ids, texts = batch.column("doc_id").to_numpy(), batch.column("text").to_pylist()
                for part in batches_by_size(texts):
                    words, bounds = hash_words(texts[part])
                    if len(words) < width:
                        continue
                    number = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                    anchor, place = _anchors(words, width)
                    whole = np.flatnonzero(number[: len(anchor)] == number[width - 1 :])
                    new = np.flatnonzero(np.diff(place[whole], prepend=-1))
                    first = whole[new]
                    windows = np.diff(np.append(new, len(whole)))
                    place = (first - bounds[number[first]]) * width + windows
                    columns = [ids[part][number[first]], anchor[first].view(np.int64), place]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "anchor", "place"])

    return docs.mapInArrow(find, _RUNS)


def _repeats_in_shard(
    doc: np.ndarray, start: np.ndarray, length: np.ndarray, words: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Documents and positions of all windows of a shard's segments that also start earlier."""
    begin = np.cumsum(length) - length
    copies = _later_ones(_range_hashes(words, begin, begin + length), doc, start)
    windows = length - width + 1
    copied = np.repeat(doc[copies], windows[copies]), _ranges(start[copies], windows[copies])

    doc, start, length, begin, windows = (a[~copies] for a in (doc, start, length, begin, windows))
    # Segments side by side with a 0 after each; words count from 1.
    offset = np.cumsum(length + 1) - length - 1
    text = np.zeros(len(length) + length.sum(), dtype=np.int64)
    text[_ranges(offset, length)] = np.unique(words[_ranges(begin, length)], return_inverse=True)[1] + 1
    found, same = FmIndex(text, width).repeated(_ranges(offset, windows), width)
    doc, start = np.repeat(doc, windows)[found], _ranges(start, windows)[found]
    again = _later_ones(same, doc, start)
    return np.append(copied[0], doc[again]), np.append(copied[1], start[again])


def _frequent(seen: dict, partitions: int) -> dict[int, int]:
    """Anchors with more than one task's share of all runs, and how many tasks should share each.

    Estimates will do: they decide which task joins a run, never whether it is joined.
    """
    share = -(-(seen["n"] or 0) // partitions)
    return {anchor: -(-n // share) for anchor, n in seen["top"] or [] if n > share}


def _repeated_windows(docs: DataFrame, by_id: DataFrame, width: int, shard_segments: int) -> DataFrame:
    """``doc_id`` and ``starts`` (packed word positions) of all windows that also start earlier, one row per document.

    ``by_id`` holds the rows of ``docs`` partitioned by ``doc_id``.
    """
    owners = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Fewer anchors than tasks can each hold more than one task's share; the sketch tracks several times as many.
    top = F.expr(f"approx_top_k(anchor, {min(owners, 10_000)}, {min(owners * 20, 1_000_000)})").alias("top")
    found = _anchor_runs(docs.where("doc_id IS NOT NULL"), width)
    runs, seen = materialize_observed(found, F.count(F.lit(1)).alias("n"), top)
    frequent = _frequent(seen, owners)
    hot = docs.sparkSession.createDataFrame(list(frequent.items()), f"anchor bigint, {N_SALT} int") if frequent else None
    shards = (seen["n"] or 0) // shard_segments + 1
    counts = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Runs of a frequent anchor have no shard of their own: each of their windows gets one.
    shard = F.when(F.col("n") <= shard_segments, F.pmod("anchor", F.lit(shards)))
    by_document = (
        salted_join(runs, counts, "anchor", ["doc_id", "place"], hot)
        .select("doc_id", F.struct("place", shard.alias("shard")).alias("run"))
        .groupBy("doc_id")
        .agg(F.collect_list("run").alias("runs"))
    )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                batch = batch.filter(batch.column("runs").is_valid())
                texts = batch.column("text").to_pylist()
                for part in batches_by_size(texts, PART_CHARACTERS):
                    words, bounds = hash_words(texts[part])
                    rows = batch.slice(part.start, part.stop - part.start)
                    runs = rows.column("runs")
                    number = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
                    place, shard = runs.flatten().flatten()
                    spread = shard.is_null().to_numpy(zero_copy_only=False)
                    first, windows = np.divmod(place.to_numpy() - 1, width)
                    windows += 1
                    # A spread run becomes one segment per window.
                    pieces = np.where(spread, windows, 1)
                    alone = np.repeat(spread, pieces)
                    number, start = np.repeat(number, pieces), _ranges(first, pieces)
                    length = np.where(alone, 1, np.repeat(windows, pieces)) + width - 1
                    doc, begin = rows.column("doc_id").to_numpy()[number], start + bounds[number]
                    hashes = _range_hashes(words, begin, begin + length)
                    own_shard = (hashes % np.uint64(shards)).astype(np.int64)
                    shard = np.where(alone, own_shard, np.repeat(shard.fill_null(0).to_numpy(), pieces))

                    blocks = []
                    known = _later_ones(hashes, doc, start)
                    if known.any():
                        count = length[known] - width + 1
                        places = np.repeat(doc[known], count), _ranges(start[known], count)
                        order = np.lexsort(places[::-1])
                        blocks.append(_block(int(shard[known][0]), places[0][order], places[1][order]))
                    order = np.lexsort((start, doc, shard))
                    order = order[~known[order]]
                    for chosen in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
                        own = words[_ranges(begin[chosen], length[chosen])]
                        blocks.append(_block(int(shard[chosen[0]]), doc[chosen], start[chosen], length[chosen], own))
                    yield _batch(blocks)

    def to_owners(doc: np.ndarray, start: np.ndarray) -> Iterator[pa.RecordBatch]:
        owner = (doc % owners).astype(np.int64)
        order = np.lexsort((start, doc, owner))
        if len(order):
            parts = np.split(order, np.flatnonzero(np.diff(owner[order])) + 1)
            yield _batch([_block(int(owner[chosen[0]]), doc[chosen], start[chosen]) for chosen in parts])

    def settle(held: list[dict]) -> Iterator[pa.RecordBatch]:
        if held:
            doc, start = (np.concatenate(side) for side in zip(*map(_places, held)))
            length = np.concatenate([_from_planes(row["lengths"]) for row in held])
            words = _from_six_bytes(b"".join(row["words"] for row in held))
            yield from to_owners(*_repeats_in_shard(doc, start, length, words, width))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        with np.errstate(over="ignore"):
            for batch in batches:
                for row in batch.to_pylist():
                    if row["words"] is None:
                        yield from to_owners(*_places(row))
                        continue
                    if held and held[-1]["shard"] != row["shard"]:
                        yield from settle(held)
                        held = []
                    held.append(row)
            yield from settle(held)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        if rows:
            doc, start = (np.concatenate(side) for side in zip(*map(_places, rows)))
            order = np.argsort(doc, kind="stable")
            doc, start = doc[order], start[order].astype("<i4")
            first = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
            packed = [part.tobytes() for part in np.split(start, first[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(doc[first], pa.int64()), pa.array(packed, pa.binary())], ["doc_id", "starts"])

    blocks = by_id.join(by_document, "doc_id", "left").mapInArrow(send, _BLOCKS).repartition("shard").sortWithinPartitions("shard")
    return blocks.mapInArrow(search, _BLOCKS).repartition("shard").mapInArrow(gather, _REPEATS)


def _told_apart(rows: DataFrame) -> DataFrame:
    """``rows`` with a ``doc_id`` that identifies them: stored numbers in the order of the ids if an id is repeated."""
    with_id = rows.where("doc_id IS NOT NULL")
    if with_id.groupBy("doc_id").count().where("count > 1").isEmpty():
        return rows
    ranked = global_rank(with_id.withColumn("_text", F.xxhash64("text")), ["doc_id", "_text"], "_number")
    return ranked.select(F.col("_number").alias("doc_id"), "id", "text").union(rows.where("doc_id IS NULL"))


def remove_repeated_passages(
    docs: DataFrame, width: int = 20, with_text: bool = False, shard_segments: int = SHARD_SEGMENTS
) -> DataFrame:
    """Drop each word covered by a window of ``width`` words that also starts earlier in ``docs`` (``doc_id``, ``text``).

    Earlier means a smaller ``doc_id``, or the same document and an earlier
    start. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` of the kept
    words joined by one space; ``with_text`` adds these words as ``text``. Windows are
    judged on the input, not on what is left. Null, empty and short texts lose
    nothing. ``shard_segments`` sets the size of an index, never the result. Rows
    that share an id are documents of their own, one after the other; rows without
    one are left as they are.
    """
    # Partitioned once for both joins, so the texts are shuffled once.
    given = F.col("doc_id").cast("long")
    rows = _told_apart(docs.select(given.alias("doc_id"), given.alias("id"), "text"))
    by_id = rows.repartition("doc_id")
    starts = _repeated_windows(rows, by_id, width, shard_segments)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            columns = (batch.column(c).to_pylist() for c in ("id", "text", "starts"))
            for doc_id, text, found in zip(*columns):
                words = text.encode("utf-8", "surrogatepass").split() if text else []
                n_words = len(words)
                if found:
                    at = np.frombuffer(found, "<i4")
                    cover = np.bincount(at, minlength=n_words + width) - np.bincount(at + width, minlength=n_words + width)
                    words = [word for word, covered in zip(words, np.cumsum(cover).tolist()) if not covered]
                kept = b" ".join(words)
                row = (doc_id, n_words, n_words - len(words), hashlib.sha256(kept).hexdigest())
                out.append((*row, kept.decode("utf-8", "surrogatepass")) if with_text else row)
            types = [pa.int64()] * 3 + [pa.string()] * (1 + with_text)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    names = ["doc_id", "n_words", "n_removed", "kept_sha256"] + ["text"] * with_text
    schema = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string" + ", text string" * with_text
    return by_id.join(starts, "doc_id", "left").select("id", "text", "starts").mapInArrow(cut, schema)
