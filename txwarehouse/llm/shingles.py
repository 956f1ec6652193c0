"""Sets of word n-grams as 64-bit numbers, computed for many texts at once.

Words are runs of characters other than ASCII white space, with A-Z in lower
case. A rolling polynomial over the bytes of a whole batch gives the hash of
any stretch of words from two running sums, so nothing is done per word in
Python. Two different n-grams share a number with odds of about 1 in 10^19.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

WORDS = 5
_CHUNK_BYTES = 1 << 20
_PIECE_WORDS = 100_000  # longer texts are hashed piece by piece, to bound memory

_BYTE_VALUES = np.random.default_rng(11).integers(0, 2**64, 256, dtype=np.uint64)
_RADIX = 0x9E3779B97F4A7C15
_INVERSE = pow(_RADIX, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class ShingleHasher:
    """Turns texts into sorted arrays of distinct shingle hashes."""

    def __init__(self, words: int = WORDS):
        self.words = words
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def sets(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """One array per text. No words give an empty set; fewer than ``words`` words are one shingle."""
        pieces: list[tuple[int, list[bytes]]] = []  # (text, words), texts in order
        size = first = 0
        for i, text in enumerate(texts):
            found = text.encode("utf-8", "surrogatepass").lower().split() if text else []
            overlap = self.words - 1
            for at in range(0, max(1, len(found) - overlap), _PIECE_WORDS):
                pieces.append((i, found[at:at + _PIECE_WORDS + overlap]))
            size += len(text or "")
            if size >= _CHUNK_BYTES:
                yield from self._hashed(pieces, first, i + 1)
                pieces, size, first = [], 0, i + 1
        if first < len(texts):
            yield from self._hashed(pieces, first, len(texts))

    def _hashed(self, pieces, first: int, last: int) -> Iterator[np.ndarray]:
        buffer = b" ".join(w for _, p in pieces for w in p) + b" "
        counts = np.array([len(p) for _, p in pieces], dtype=np.int64)
        owners = np.array([i for i, _ in pieces], dtype=np.int64)
        data = np.frombuffer(buffer, dtype=np.uint8)
        if len(data) >= len(self._up):
            self._up, self._down = (_powers(b, 2 * len(data)) for b in (_RADIX, _INVERSE))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self._up[:len(data)], out=sums[1:])

        ends = np.flatnonzero(data == 32)
        starts = np.concatenate(([0], ends[:-1] + 1))
        bounds = np.concatenate(([0], np.cumsum(counts)))
        n = np.where(counts >= self.words, counts - self.words + 1, np.minimum(counts, 1))  # shingles per piece
        offsets = np.concatenate(([0], np.cumsum(n)))
        begin = np.arange(offsets[-1]) + np.repeat(bounds[:-1] - offsets[:-1], n)
        until = begin + np.repeat(np.minimum(counts, self.words) - 1, n)
        left = starts[begin]
        h = (sums[ends[until]] - sums[left]) * self._down[left]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)

        per_text = np.searchsorted(owners, np.arange(first, last + 1))
        for a, b in zip(offsets[per_text[:-1]].tolist(), offsets[per_text[1:]].tolist()):
            yield np.unique(h[a:b])
