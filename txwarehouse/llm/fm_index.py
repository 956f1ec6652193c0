"""A full-text index of a batch of documents over words, as numpy arrays.

The index is the Burrows-Wheeler transform of the batch's word numbers, kept
in a wavelet matrix that answers "how often does word w occur before row i"
with one look-up per bit. Backward search narrows all phrases at once, one
word at a time. A row's place in the text is stored for every
``SAMPLE_EVERY``-th word and for the first word of each document; from any
other row, stepping back through the text reaches such a word.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


class FMIndex:
    """``words`` holds numbers from 1 on; 0 separates stretches that no phrase may span.

    It must begin with a 0.
    """

    def __init__(self, words: np.ndarray):
        n = len(words)
        order = _suffix_order(words)
        before = words[order - 1]  # the word in front of each suffix, in suffix order
        top = int(words.max(initial=1))
        self.first = np.concatenate(([0], np.cumsum(np.bincount(words, minlength=top + 1))))
        self.levels = []
        column = before
        for bit in range(top.bit_length() - 1, -1, -1):
            ones = (column >> bit) & 1
            counted = np.concatenate(([0], np.cumsum(ones)))
            zeros = n - int(counted[-1])
            self.levels.append((bit, counted, zeros))
            column = np.concatenate((column[ones == 0], column[ones == 1]))
        self.before = before
        place = np.arange(n)
        sampled = (place % SAMPLE_EVERY == 0) | (words[place - 1] == 0) | (words == 0)
        self.position = np.where(sampled[order], order, -1)

    def rank(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each ``word`` is in front of the suffixes above its ``row``."""
        start, end = np.zeros_like(row), row
        for bit, counted, zeros in self.levels:
            one = (word >> bit) & 1 == 1
            a, b = counted[start], counted[end]
            start = np.where(one, zeros + a, start - a)
            end = np.where(one, zeros + b, end - b)
        return end - start

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences as (phrase number, position); phrases are rows of equal length."""
        low = self.first[np.minimum(phrases[:, -1], len(self.first) - 2)]
        high = self.first[np.minimum(phrases[:, -1], len(self.first) - 2) + 1]
        alive = np.flatnonzero((high > low) & (phrases.max(axis=1) < len(self.first) - 1))
        low, high = low[alive], high[alive]
        for column in range(phrases.shape[1] - 2, -1, -1):
            word = phrases[alive, column]
            low = self.first[word] + self.rank(word, low)
            high = self.first[word] + self.rank(word, high)
            kept = high > low
            alive, low, high = alive[kept], low[kept], high[kept]
        count = high - low
        phrase = np.repeat(alive, count)
        row = np.arange(count.sum()) + np.repeat(low - np.concatenate(([0], np.cumsum(count)[:-1])), count)
        return phrase, self.locate(row)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Positions of suffixes, by stepping back to the nearest stored one."""
        found = self.position[row]
        steps = 0
        open_ = np.flatnonzero(found < 0)
        row = row[open_]
        while len(open_):
            word = self.before[row]
            row = self.first[word] + self.rank(word, row)
            steps += 1
            at = self.position[row]
            done = at >= 0
            found[open_[done]] = at[done] + steps
            open_, row = open_[~done], row[~done]
        return found


def _suffix_order(words: np.ndarray) -> np.ndarray:
    """Suffixes in order, by doubling the compared length until no two are equal.

    Every separator counts as a word of its own, smaller than all words and in
    text order, so comparisons end there.
    """
    n = len(words)
    separators = words == 0
    rank = np.where(separators, np.cumsum(separators), words + int(separators.sum())).astype(np.int64)
    length = 1
    while True:
        ahead = np.zeros(n, dtype=np.int64)
        ahead[:n - length] = rank[length:] + 1
        key = rank * (int(rank.max()) + 2) + ahead
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
        rank[order] = new
        if new[-1] == n - 1 or length >= n:
            return order
        length *= 2
