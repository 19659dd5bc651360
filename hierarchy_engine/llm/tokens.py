"""Byte-level BPE ids of whole texts, with the ids of recurring pieces remembered.

A byte-level BPE splitter never forms a token across the point where white
space follows other text. Texts are cut at these points, each distinct piece is
encoded once per Python worker by the ``tokenizers`` library, and a text's ids
are the ids of its pieces in order: the same ids as encoding the text at once.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

# Unicode white space, as the splitting pattern of byte-level BPE sees it.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_PIECES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
# Pieces encoded by one call, and pieces remembered before a worker starts afresh.
_PER_CALL = 256
_REMEMBERED = 1_000_000


class PieceEncoder:
    """Encodes texts with one tokenizer file; ids come as little-endian uint32 bytes."""

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self.vocabulary_size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        # In the byte-level alphabet one letter of a token stands for one byte of text.
        self._bytes_of_id = np.array(
            [len(self._tokenizer.id_to_token(i) or "") for i in range(self.vocabulary_size)], dtype=np.int64
        )
        self._known: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> None:
        spaced = [p for p in pieces if p[0].isspace() and not p[-1].isspace()]
        alone = [p for p in pieces if not (p[0].isspace() and not p[-1].isspace())]
        for found, piece in zip(self._tokenizer.encode_batch_fast(alone, add_special_tokens=False), alone):
            self._known[piece] = np.array(found.ids, dtype="<u4").tobytes()
        # Pieces that start with white space can be encoded in one run: the cut between them is a token boundary.
        runs = [spaced[i : i + _PER_CALL] for i in range(0, len(spaced), _PER_CALL)]
        encoded = self._tokenizer.encode_batch_fast(["".join(run) for run in runs], add_special_tokens=False)
        for run, found in zip(runs, encoded):
            ids = np.array(found.ids, dtype="<u4")
            ends = np.cumsum(self._bytes_of_id[ids])
            cuts = np.searchsorted(ends, np.cumsum([len(p.encode()) for p in run])) + 1
            data, start = ids.tobytes(), 0
            for piece, cut in zip(run, cuts.tolist()):
                self._known[piece] = data[4 * start : 4 * cut]
                start = cut

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for a null or empty text."""
        pieces = [_PIECES.findall(text) if text else [] for text in texts]
        if len(self._known) > _REMEMBERED:
            self._known.clear()
        known = self._known
        missing = {piece for found in pieces for piece in found if piece not in known}
        if missing:
            self._learn(list(missing))
        return [b"".join([known[piece] for piece in found]) for found in pieces]


@lru_cache(maxsize=2)
def piece_encoder(tokenizer_file: str) -> PieceEncoder:
    """The worker's encoder for ``tokenizer_file``, kept between tasks."""
    return PieceEncoder(tokenizer_file)


def in_small_batches(columns: list[list], texts: list[str | None], chars: int = 2_000_000):
    """Cut parallel lists into runs of about ``chars`` characters of text, at least one row each."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= chars:
            yield [c[start : i + 1] for c in columns]
            start, size = i + 1, 0
    if start < len(texts):
        yield [c[start:] for c in columns]
