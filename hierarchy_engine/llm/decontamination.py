"""Find passages of a benchmark in documents by q-gram counts and banded alignment.

Every 80 bytes of a benchmark text are a piece, wherever they start. If a piece of ``m`` bytes occurs
in a document with at most ``e`` edits, the two share at least
``m - q + 1 - q * e`` q-grams whose diagonals (document position minus piece
position) lie within ``e`` of each other. Shared q-grams are counted in
overlapping bands of diagonals; bands that meet the bound are aligned.

Items too short to hold a q-gram must occur exactly, as words of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierarchy_engine.llm.words import batches_by_size

Q = 12
PIECE = 80
EDIT_RATE = 0.05
# Diagonals between the starts of neighbouring bands; a band is twice as wide. Not below any piece's edit budget.
BAND = int(PIECE * EDIT_RATE)
# Benchmark characters searched in one pass over the documents, which bounds the index in each worker.
BLOCK_CHARS = 4_000_000
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)
_SLOT_BITS = 22
# Pieces aligned at once, which bounds the memory of a task.
_ALIGNED = 20_000
_SPACES = bytes(32 if b in b" \t\n\r\x0b\x0c" else b for b in range(256))


def plain(text: str | None) -> bytes:
    """The bytes that are compared: small letters, white space as spaces, as many code points as the text."""
    text = text or ""
    small = text.lower()
    if len(small) != len(text):  # a few capitals have two small code points
        small = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
    return small.encode("utf-8", "replace").translate(_SPACES)


def gram_codes(data: np.ndarray) -> np.ndarray:
    """A 64-bit code for the ``Q`` bytes from each position on."""
    if len(data) < Q:
        return np.zeros(0, dtype=np.uint64)
    eights = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    return eights[: len(data) - Q + 1] * _FACTORS[0] + eights[Q - 8 :] * _FACTORS[1]


def _by_length(items: list[tuple[int, bytes]]) -> dict[int, dict[bytes, list[int]]]:
    """Short items by their length and bytes, without outer spaces; blank items are left out."""
    found: dict[int, dict[bytes, list[int]]] = {}
    for item, text in items:
        if text := text.strip(b" "):
            found.setdefault(len(text), {}).setdefault(text, []).append(item)
    return found


class PieceIndex:
    """The q-grams of a block of benchmark items. Every ``PIECE`` bytes of an item are a piece; a shorter item is one."""

    def __init__(self, items: list[tuple[int, bytes]]) -> None:
        self.whole = _by_length([(item, t) for item, t in items if len(t) < Q])
        items = [(item, t) for item, t in items if len(t) >= Q]
        self.items = [item for item, _ in items]
        self.size = np.array([len(t) for _, t in items], dtype=np.int64)
        self.length = np.minimum(self.size, PIECE)
        self.edits = np.minimum((self.length * EDIT_RATE).astype(np.int64), (self.length - Q) // Q)
        self.bound = self.length - Q + 1 - Q * self.edits
        self.begin = np.cumsum(self.size) - self.size
        self.letters = np.frombuffer(b"".join(t for _, t in items) + bytes(PIECE), dtype=np.uint8)
        code = np.concatenate([np.zeros(0, np.uint64), *(gram_codes(np.frombuffer(t, dtype=np.uint8)) for _, t in items)])
        grams = self.size - Q + 1
        order = np.argsort(code, kind="stable")
        self.item = np.repeat(np.arange(len(items)), grams)[order]
        self.offset = (np.arange(len(code)) - np.repeat(np.cumsum(grams) - grams, grams))[order]
        self.codes, self.first, self.count = np.unique(code[order], return_index=True, return_counts=True)
        self.slots = np.zeros(1 << _SLOT_BITS, dtype=bool)
        self.slots[self.codes >> np.uint64(64 - _SLOT_BITS)] = True

    def candidates(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces (item and start) and bands (by their first diagonal) that share enough q-grams with ``data``."""
        if not self.items:
            return (np.zeros(0, dtype=np.int64),) * 3
        codes = gram_codes(data)
        at = np.flatnonzero(self.slots[codes >> np.uint64(64 - _SLOT_BITS)])
        k = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
        same = self.codes[k] == codes[at]
        at, k = at[same], k[same]
        each = self.count[k]
        entry = np.repeat(self.first[k] - np.cumsum(each) + each, each) + np.arange(each.sum())
        longest = int(self.size.max())
        band = (np.repeat(at, each) - self.offset[entry] + longest) // BAND
        n_bands = (len(data) + longest) // BAND + 1
        key = self.item[entry] * n_bands + band
        key, offset = np.concatenate([key, key - 1]), np.tile(self.offset[entry], 2)
        order = np.lexsort((offset, key))
        key, offset = key[order], offset[order]
        # Shared q-grams, as many as the bound asks for, that lie within one piece: all pieces around them are candidates.
        item = key // n_bands
        last = np.arange(len(key)) + self.bound[item] - 1
        k = np.flatnonzero(last < len(key))
        k = k[(key[last[k]] == key[k]) & (offset[last[k]] - offset[k] <= self.length[item[k]] - Q)]
        key, item, last = key[k], item[k], offset[last[k]]
        low = np.maximum(0, last - self.length[item] + Q)
        high = np.minimum(offset[k], self.size[item] - self.length[item])
        low[1:] = np.where(key[1:] == key[:-1], np.maximum(low[1:], high[:-1] + 1), low[1:])
        each = np.maximum(0, high - low + 1)
        start = np.repeat(low - np.cumsum(each) + each, each) + np.arange(each.sum())
        return np.repeat(item, each), start, np.repeat(key % n_bands * BAND - longest, each) + start

    def whole_words(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Where ``data`` holds a short item between spaces or ends of a text: item, start and end."""
        if not self.whole:
            return
        apart = np.concatenate([[True], (data == 32) | (data == 0), np.ones(Q, dtype=bool)])
        starts = np.flatnonzero(apart[: len(data)] & ~apart[1 : len(data) + 1])
        padded = np.concatenate([data, np.zeros(Q, dtype=np.uint8)])
        for length, texts in self.whole.items():
            at = starts[apart[starts + length + 1]]
            words = np.ascontiguousarray(padded[at[:, None] + np.arange(length)]).view(f"S{length}")[:, 0]
            for k in np.flatnonzero(np.isin(words, np.array(list(texts)))).tolist():
                for item in texts[bytes(words[k])]:
                    yield item, int(at[k]), int(at[k]) + length

    def align(self, data: np.ndarray, item: np.ndarray, start: np.ndarray, diagonal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fewest edits that turn each piece into text on its band, and where that text ends."""
        width = 2 * BAND + 2 * BAND
        padded = np.concatenate([np.zeros(2 * PIECE, np.uint8), data, np.zeros(2 * PIECE + width, np.uint8)])
        lanes = np.arange(width)
        base = diagonal[:, None] - BAND + lanes + 2 * PIECE
        cost = np.zeros((len(item), width), dtype=np.int64)
        edits, ends = np.full(len(item), PIECE), np.zeros(len(item), dtype=np.int64)
        first, length = self.begin[item] + start, self.length[item]
        for s in range(PIECE):
            new = cost + (self.letters[np.minimum(first + s, len(self.letters) - 1)][:, None] != padded[base + s])
            new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(new - lanes, axis=1) + lanes
            done = length == s + 1
            if done.any():
                edits[done] = cost[done].min(axis=1)
                ends[done] = base[done, cost[done].argmin(axis=1)] + s + 1 - 2 * PIECE
        return edits, ends


@lru_cache(maxsize=1)
def _index(block) -> PieceIndex:
    return PieceIndex(block.value)


def _search(texts: list[str | None], index: PieceIndex) -> Iterator[tuple[int, int, int, int, int]]:
    """Merged regions ``(text number, item, start, end, edits)`` in code points."""
    encoded = [plain(t) for t in texts]
    data = np.frombuffer(b"\0".join(encoded) + b"\0", dtype=np.uint8)
    with np.errstate(over="ignore"):
        piece, first, diagonal = index.candidates(data)
    starts_of = np.cumsum([0] + [len(e) + 1 for e in encoded])
    for item, start, end in index.whole_words(data):
        t = int(np.searchsorted(starts_of, start, side="right")) - 1
        before = len(encoded[t][: start - starts_of[t]].decode("utf-8", "ignore"))
        yield t, item, before, before + len(bytes(data[start:end]).decode("utf-8", "ignore")), 0
    if not len(piece):
        return
    parts = [slice(a, a + _ALIGNED) for a in range(0, len(piece), _ALIGNED)]
    edits, ends = (np.concatenate(c) for c in zip(*(index.align(data, piece[p], first[p], diagonal[p]) for p in parts)))
    near = edits <= index.edits[piece]
    piece, edits, ends = piece[near], edits[near], ends[near]
    text = np.searchsorted(starts_of, ends - 1, side="right") - 1
    found: dict[tuple[int, int], list[list[int]]] = {}
    rows = zip(text.tolist(), piece.tolist(), (ends - starts_of[text]).tolist(), edits.tolist())
    for t, p, end, e in sorted(rows, key=lambda r: (r[0], index.items[r[1]], r[2])):
        start = max(0, end - int(index.length[p]))
        regions = found.setdefault((t, index.items[p]), [])
        if regions and start <= regions[-1][1]:
            regions[-1] = [regions[-1][0], max(end, regions[-1][1]), max(e, regions[-1][2])]
        else:
            regions.append([start, end, e])
    for (t, item), regions in found.items():
        for start, end, e in regions:
            before = len(encoded[t][:start].decode("utf-8", "ignore"))
            yield t, item, before, before + len(encoded[t][start:end].decode("utf-8", "ignore")), e


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """The benchmark in blocks of bounded size."""
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator():
        data = plain(text)
        block.append((item, data))
        size += len(data)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Regions of ``docs`` (``doc_id``, ``text``) that repeat an 80-byte piece of ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``start`` and ``end`` (code points) and
    ``edits``, the most edits in one piece of the region; up to 5 % are allowed,
    case and kind of white space don't count. Shorter items must occur whole,
    items below 24 bytes without an edit, and items below 12 bytes also between
    white space. Null, blank and empty texts match nothing; repeated documents each give their rows.
    A benchmark of any size is searched in blocks, one pass over the documents each.
    """
    spark = docs.sparkSession
    schema = "doc_id bigint, item_id bigint, start bigint, end bigint, edits int"
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    result = None
    for block in _blocks(benchmark):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = _index(shared)
            for batch in batches:
                ids, found = batch.column("doc_id").to_pylist(), []
                texts = batch.column("text").to_pylist()
                for part in batches_by_size(texts):
                    found += [(ids[part.start + t], *row) for t, *row in _search(texts[part], index)]
                columns = list(zip(*found)) or [()] * 5
                types = [pa.int64()] * 4 + [pa.int32()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "start", "end", "edits"]
                )

        part = texts.mapInArrow(search, schema)
        result = part if result is None else result.union(part)
    return result if result is not None else spark.createDataFrame([], schema)


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with all columns, less the documents that hold a benchmark passage.

    Items below 12 bytes rule no document out: a word or two can be in any text.
    No row needs an id, and repeated rows stay or go together.
    """
    kept = docs
    for block in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast([(item, text) for item, text in block if len(text) >= Q])

        def select(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = _index(shared)
            for batch in batches:
                texts, clean = batch.column("text").to_pylist(), np.ones(len(batch), dtype=bool)
                for part in batches_by_size(texts):
                    for t, *_ in _search(texts[part], index):
                        clean[part.start + t] = False
                yield batch.filter(pa.array(clean))

        kept = kept.mapInArrow(select, docs.schema)
    return kept
