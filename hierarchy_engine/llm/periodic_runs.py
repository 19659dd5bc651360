"""Find runs of words that repeat with a fixed period, and collapse them to one period.

A run is a stretch of words in which words ``q`` apart are the same, as long as
it can be, at least four times as long as ``q``, its smallest period.

Periods are searched in groups whose largest is at most 1.5 times the smallest,
``a``. In a run of such a period, ``3 a`` words (the overlap of the run with
itself one period later holds at least as many) occur again exactly one period
later and not before. So the ``3 a``-grams of a text are indexed, and each
occurrence is paired with the next one: a pair whose lag belongs to the group is
a seed, and no text gives more seeds than it has words. A seed is extended along
its diagonal in both directions. A table with the furthest word covered for each
lag rules out the other seeds of the same run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierarchy_engine.llm.words import batches_by_size, hash_words, mix

# A run has at least this many periods, and this many words.
PERIODS, SHORTEST = 4, 6
_RUN = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _joined_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(0xD1342543DE82EF95) + right)


def _gram_hashes(words: np.ndarray, sizes: list[int]) -> Iterator[np.ndarray]:
    """Hashes of the grams of each size (ascending) from every position, built from grams of 1, 2, 4 ... words."""
    power, width = words, 1
    for size in sizes:
        while 2 * width <= size:
            power, width = _joined_hashes(power[:-width], power[width:]), 2 * width
        # Two overlapping grams of the largest power of two cover the size.
        yield _joined_hashes(power[: len(words) - size + 1], power[size - width : len(words) - width + 1])


def _next_occurrences(grams: np.ndarray, at: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of the positions ``at`` whose gram starts at another of them in the same text, and how far behind it does so next (0 for the last)."""
    at = at[at < len(grams)]
    order = np.argsort(grams[at], kind="stable")
    sorted_at = at[order]
    again = (grams[sorted_at[1:]] == grams[sorted_at[:-1]]) & (text[sorted_at[1:]] == text[sorted_at[:-1]])
    lags, repeated = np.zeros(len(at), dtype=np.int64), np.zeros(len(at), dtype=bool)
    lags[order[:-1][again]] = np.diff(sorted_at)[again]
    repeated[order[:-1][again]] = repeated[order[1:][again]] = True
    return at[repeated], lags[repeated]


def _matching(words: np.ndarray, i: int, j: int, step: int, room: int) -> int:
    """How many words from ``i`` and ``j`` on are the same in direction ``step``, ``room`` at most."""
    done, size = 0, 16
    while done < room:
        size = min(2 * size, room - done)
        at = step * np.arange(done, done + size)
        differ = words[i + at] != words[j + at]
        if differ.any():
            return done + int(differ.argmax())
        done += size
    return done


def runs_of_texts(words: np.ndarray, bounds: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """The runs ``(start, length, period)`` of each text by start and period; text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``."""
    found: list[dict[tuple[int, int], int]] = [{} for _ in bounds[1:]]
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    longest = int(np.diff(bounds).max(initial=0)) // PERIODS
    groups, low = [], 1
    while low <= longest:
        groups.append((low, low * 3 // 2))
        low = low * 3 // 2 + 1
    at = np.arange(len(words))
    with np.errstate(over="ignore"):
        for (low, high), grams in zip(groups, _gram_hashes(words, [3 * low for low, _ in groups])):
            # A gram occurs again only where the shorter gram at its start does, so few positions are left soon.
            at, lags = _next_occurrences(grams, at, text)
            if not len(at):
                break
            covered: dict[tuple[int, int], int] = {}
            fits = (lags >= low) & (lags <= high)
            seeds, seed_lags = at[fits], lags[fits]
            # Seeds that follow one of the same lag lie on its stretch.
            first = np.ones(len(seeds), dtype=bool)
            first[1:] = (np.diff(seeds) > 1) | (np.diff(seed_lags) != 0)
            for i, lag in zip(seeds[first].tolist(), seed_lags[first].tolist()):
                t = int(text[i])
                if i < covered.get((t, lag), 0):
                    continue
                begin, end = int(bounds[t]), int(bounds[t + 1])
                right = i + lag + _matching(words, i, i + lag, 1, end - i - lag)
                left = i - _matching(words, i - 1, i - 1 + lag, -1, i - begin)
                covered[t, lag] = right - lag
                if right - left >= max(SHORTEST, PERIODS * lag):
                    # A multiple of the smallest period gives the same stretch.
                    stretch = left - begin, right - left
                    found[t][stretch] = min(lag, found[t].get(stretch, lag))
    return [sorted(((start, length, q) for (start, length), q in runs.items()), key=lambda r: (r[0], r[2])) for runs in found]


def _kept_words(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of ``n`` words stay when every run keeps its first period only."""
    change = np.zeros(n + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change[:-1]) == 0


def collapse_periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``text`` for every row of ``docs`` (``doc_id``, ``text``).

    ``runs`` lists every run as ``start`` (word number from 0), ``length`` and
    ``period``, by start and period. ``text`` has the words that no run repeats
    after its first period, joined by one space. Words are runs of anything but
    ASCII white space and are compared exactly. A null, empty or all-white text
    has no runs and an empty text. Repeated rows each give a row, other columns
    are ignored, and an empty input gives an empty result.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
            for part in batches_by_size(texts):
                hashes, bounds = _hashed(texts[part])
                runs = runs_of_texts(hashes, bounds)
                left = []
                for text, found in zip(texts[part], runs):
                    words = (text or "").encode("utf-8", "surrogatepass").split()
                    if found:
                        words = [words[k] for k in np.flatnonzero(_kept_words(len(words), found)).tolist()]
                    left.append(b" ".join(words))
                rows = [[{"start": s, "length": n, "period": q} for s, n, q in found] for found in runs]
                kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
                columns = [ids[part.start : part.stop], pa.array(rows, kind), pa.array(left, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collapse, f"doc_id bigint, runs {_RUN}, text string")


def _hashed(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        return hash_words(texts)
