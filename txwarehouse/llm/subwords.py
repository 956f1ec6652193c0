"""Character n-grams of words, hashed for whole batches of text at once.

Texts are lower-cased and everything but letters becomes one space, so an
n-gram that begins or ends with a space is a prefix or suffix of its word.
N-grams are taken over UTF-8 bytes; every byte beyond ASCII counts as a letter.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BITS = 18
BATCH_BYTES = 1 << 21

_LETTER_BYTES = bytes(b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def letters(text: str | None) -> bytes:
    """The words of a text in lower case, with one space before, between and after them."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").translate(_LETTER_BYTES).split()
    return b" ".join([b"", *words, b""]) if words else b" "


def batches(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, start of each text) for runs of texts of about ``BATCH_BYTES``."""
    parts, size = [], 0
    for text in texts:
        parts.append(letters(text))
        size += len(parts[-1])
        if size >= BATCH_BYTES:
            yield _joined(parts)
            parts, size = [], 0
    if parts:
        yield _joined(parts)


def _joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return (np.frombuffer(b"".join(parts), dtype=np.uint8),
            np.concatenate(([0], np.cumsum([len(p) for p in parts])[:-1])).astype(np.int64))


def grams(data: np.ndarray, n: int, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """(place, hash) of every n-gram that has no space but at its ends."""
    size = max(0, len(data) - n + 1)
    h = np.full(size, n, dtype=np.uint32)
    inside = np.ones(size, dtype=bool)
    for k in range(n):
        part = data[k:k + size]
        h = (h ^ part) * np.uint32(0x01000193)
        if 0 < k < n - 1:
            inside &= part != 32
    if n == 2:
        inside &= (data[:size] != 32) | (data[1:1 + size] != 32)
    place = np.flatnonzero(inside)
    return place, (h[place] * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)
