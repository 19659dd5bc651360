"""64-bit hashes of the words of many texts at once, in numpy.

A word is a run of anything but the ASCII white space characters
(``[^\\x20\\x09-\\x0D]+``). All texts of a batch are joined and hashed in a few
passes over their UTF-8 bytes, with no Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Odd 64-bit multipliers; all arithmetic wraps around modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Classes of bytes: 0 white space, 1 letters and digits (every byte of a non-ASCII character included), 2 other marks.
_CLASS = np.array([0 if b in b" \t\n\r\x0b\x0c" else 1 if b > 127 or chr(b).isalnum() else 2 for b in range(256)], np.int8)
_WORD = np.minimum(_CLASS, 1)
# Bytes of text hashed together, which bounds the memory of a task.
BATCH_BYTES = 2_000_000
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``; the longest table is kept."""
    if base not in _powers or len(_powers[base]) < n:
        table = np.full(max(n, BATCH_BYTES), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


def hash_words(
    texts: list[str | None], lower: bool = False, split_marks: bool = False, cut: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in order, and the bounds of each text among them.

    Text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``; a null or empty text
    has none. ``lower`` turns A-Z into a-z first. ``split_marks`` makes runs of
    marks, such as ``!!`` at the end of a word, words of their own. ``cut`` hashes
    only so many bytes of each word, so that forms of one stem are the same.
    """
    encoded = [t.encode("utf-8", "surrogatepass") if t else b"" for t in texts]
    joined = b"\n" + b"\n".join(encoded) + b"\n"
    data = np.frombuffer(joined.lower() if lower else joined, dtype=np.uint8)
    kind = (_CLASS if split_marks else _WORD)[data]
    change = np.flatnonzero(np.diff(kind)) + 1
    filled = kind[change[:-1]] > 0
    starts, ends = change[:-1][filled], change[1:][filled]
    if cut is not None:
        ends = np.minimum(ends, starts + cut)
    sums = np.multiply(data + np.uint64(1), powers(_BASE, len(data)))
    np.cumsum(sums, out=sums)
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * powers(_INVERSE, len(data))[starts])
    text_starts = np.cumsum([1] + [len(e) + 1 for e in encoded])
    return hashes, np.searchsorted(starts, text_starts)


def batches_by_size(texts: list[str | None], size: int = BATCH_BYTES // 2) -> Iterator[slice]:
    """Runs of texts with about ``size`` characters each, at least one text."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= size:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
