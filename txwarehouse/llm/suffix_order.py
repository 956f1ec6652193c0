"""Sorts the suffixes of texts larger than memory by induced sorting.

A suffix is *falling* if its first differing neighbour on the right is smaller, and
*rising* if it is greater. Rising suffixes that follow a falling character are the
seeds. Once they are in order, all others follow from them:

1. A scan in ascending order takes suffixes from a priority queue. The suffix one
   character to the left of a scanned one, if it is falling, comes later in the same
   scan, and goes into the queue.
2. A scan in descending order does the same for the rising suffixes, starting from
   the falling ones.

The seeds themselves are ordered by the stretches of text between them, which are
sorted through the same queue. If stretches repeat, each gets a number, and the text of these numbers, at most half as long, is
sorted the same way first.

The queue carries each suffix with the length of the prefix it shares with the one
before it (up to ``cap``). That of an induced suffix is one more than the least value
scanned since the last suffix with the same first character was induced.

Queue rows beyond ``held`` lie in a temporary file of the task, as Spark's own sorts
do; nothing else reads it, and a repeated task starts afresh. Rows are handled in
blocks of arrays: keys only grow during a scan, so all rows up to the least key that
a block induces can be scanned at once.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import numpy as np

BLOCK = 1 << 20  # rows scanned at once if their keys are equal
SORTED = 1 << 13  # rows of different keys that are sorted at once
_NEVER = np.iinfo(np.int64).max
Rows = tuple[np.ndarray, np.ndarray, np.ndarray]  # key, position, shared prefix
_TYPES = (np.int64, np.int64, np.uint8)


def space(n: int, dtype, held: int) -> np.ndarray:
    """An array of zeros, in a temporary file if it has more than ``held`` elements."""
    if n <= held:
        return np.zeros(n, dtype)
    with tempfile.TemporaryFile() as file:
        return np.memmap(file, dtype=dtype, mode="w+", shape=(n,))


class Queue:
    """A priority queue for keys that never fall below the last one taken.

    Rows lie in lanes by the highest bit in which their key differs from that last
    one. Only the lowest lane is ever sorted. Rows with equal keys leave in the order
    in which they came.
    """

    def __init__(self, held: int):
        self.held, self.inside = held, 0
        self.last = 0
        self.lanes: dict[int, list] = {}
        self.ready: Rows | None = None
        self.until = -1  # keys up to this one belong to the sorted rows
        self.file = None

    def push(self, rows: Rows) -> None:
        near = rows[0] <= self.until
        if near.any():
            new = tuple(r[near] for r in rows)
            both = tuple(np.concatenate(p) for p in zip(self.ready, new)) if self.ready else new
            order = np.argsort(both[0], kind="stable")
            self.ready = tuple(r[order] for r in both)
            rows = tuple(r[~near] for r in rows)
        if not len(rows[0]):
            return
        lanes = np.frexp((rows[0] ^ self.last).astype(np.float64))[1].astype(np.uint8)
        if lanes[0] == lanes[-1] and (lanes == lanes[0]).all():
            self._keep(int(lanes[0]), rows)
            return
        order = np.argsort(lanes, kind="stable")
        rows, lanes = tuple(r[order] for r in rows), lanes[order]
        cuts = np.flatnonzero(np.diff(lanes)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(lanes)]):
            self._keep(int(lanes[a]), tuple(r[a:b] for r in rows))

    def pop(self) -> Rows | None:
        """The next rows in ascending order; ``give_back`` returns those that must wait."""
        while self.ready is None:
            if not self.lanes:
                return None
            lane = min(self.lanes)
            parts = self.lanes[lane]
            if lane == 0:
                self.until = -1
                self.ready = self._join(parts, BLOCK)
                if not parts:
                    del self.lanes[0]
            elif sum(self._size(p) for p in parts) <= SORTED:
                rows = self._join(self.lanes.pop(lane), SORTED)
                order = np.argsort(rows[0], kind="stable")
                self.ready = tuple(r[order] for r in rows)
                self.until = int(self.last | ((1 << lane) - 1))
                self.last = int(self.ready[0][0])
            else:
                del self.lanes[lane]
                self.until = -1
                self.last = min(self._least(p) for p in parts)
                while parts:
                    self.push(self._join(parts, BLOCK))
        rows, self.ready = self.ready, None
        return rows

    def give_back(self, rows: Rows) -> None:
        self.ready = rows

    def _keep(self, lane: int, rows: Rows) -> None:
        self.inside += len(rows[0])
        self.lanes.setdefault(lane, []).append(rows if self.inside <= self.held else self._store(rows))

    def _store(self, rows: Rows) -> list[int]:
        self.file = self.file or tempfile.TemporaryFile()
        at = self.file.seek(0, 2)
        for r, t in zip(rows, _TYPES):
            self.file.write(np.ascontiguousarray(r, dtype=t).data)
        self.inside -= len(rows[0])
        return [at, len(rows[0]), int(rows[0].min())]

    def _load(self, part) -> Rows:
        if isinstance(part, tuple):
            return part
        self.file.seek(part[0])
        self.inside += part[1]
        return tuple(np.frombuffer(self.file.read(part[1] * np.dtype(t).itemsize), dtype=t) for t in _TYPES)

    def _size(self, part) -> int:
        return len(part[0]) if isinstance(part, tuple) else part[1]

    def _least(self, part) -> int:
        return int(part[0].min()) if isinstance(part, tuple) else part[2]

    def _join(self, parts: list, limit: int) -> Rows:
        """Takes parts from the front until they hold ``limit`` rows."""
        n = size = 0
        while n < len(parts) and (n == 0 or size + self._size(parts[n]) <= limit):
            size += self._size(parts[n])
            n += 1
        taken = [self._load(p) for p in parts[:n]]
        del parts[:n]
        self.inside -= size
        return tuple(np.concatenate(c) for c in zip(*taken)) if n > 1 else taken[0]


class _Prefixes:
    """Works out the shared prefixes of induced suffixes from those scanned."""

    def __init__(self, cap: int, codes: int):
        self.cap, self.scanned = cap, 0
        self.induced_at = np.full(codes, -1, dtype=np.int64)  # when a first character was last induced
        self.seen_at = np.full(cap + 1, -1, dtype=np.int64)  # when a value was last scanned

    def of(self, shared: np.ndarray, places: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """``places`` in the scanned block induce suffixes that start with ``codes``."""
        out = np.zeros(len(places), dtype=np.uint8)
        if len(places):
            order = np.argsort(codes, kind="stable")
            at, code = places[order], codes[order]
            first = np.concatenate(([True], code[1:] != code[:-1]))
            before = self.induced_at[code[first]]
            least = np.minimum.accumulate(shared)[at[first]]
            ago = np.searchsorted(np.maximum.accumulate(self.seen_at), before, side="right")
            value = np.empty(len(at), dtype=np.int64)
            value[first] = np.where(before < 0, -1, np.minimum(least, ago))
            rest = np.flatnonzero(~first)
            value[rest] = _least_between(shared, at[rest - 1] + 1, at[rest])
            out[order] = np.minimum(value + 1, self.cap)
            final = np.concatenate((first[1:], [True]))
            self.induced_at[code[final]] = self.scanned + at[final]
        self.seen_at[shared] = self.scanned + np.arange(len(shared))
        self.scanned += len(shared)
        return out


def _least_between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values[first:last + 1]`` for each pair of places."""
    out = np.empty(len(first), dtype=np.int64)
    level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
    table = values
    for k in range(int(level.max()) + 1 if len(level) else 0):
        if k:
            half = 1 << (k - 1)
            table = np.minimum(table[:-half], table[half:])
        here = np.flatnonzero(level == k)
        out[here] = np.minimum(table[first[here]], table[last[here] - (1 << k) + 1])
    return out


def _scan(text: np.ndarray, rising: np.ndarray, up: bool, seeds: Iterable[tuple[np.ndarray, np.ndarray]],
          cap: int, held: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Scans in ascending (``up``) or descending order from ``seeds``.

    Yields positions, shared prefixes and whether each suffix was induced.
    """
    top = int(text.max())
    queue, prefixes = Queue(held), _Prefixes(cap, top + 1) if cap else None

    def code(positions: np.ndarray) -> np.ndarray:
        found = text[positions].astype(np.int64)
        return found if up else top - found

    for positions, shared in seeds:
        queue.push((2 * code(positions) + 1, positions, shared))
    before = None  # key and position of the last suffix scanned
    while (rows := queue.pop()) is not None:
        keys, positions, shared = rows
        left = positions - 1
        fits = (left >= 0) & (rising[left] != up)
        left_code = code(left)
        if keys[0] != keys[-1]:
            least = np.minimum.accumulate(np.where(fits, 2 * left_code, _NEVER))
            late = np.flatnonzero(keys[1:] > least[:-1])
            if len(late):
                n = int(late[0]) + 1
                queue.give_back(tuple(r[n:] for r in rows))
                keys, positions, shared, left, fits, left_code = (r[:n] for r in (keys, positions, shared, left, fits, left_code))
        places = np.flatnonzero(fits)
        new = np.zeros(len(places), dtype=np.uint8)
        if cap:
            shared = shared.copy()
            around = np.concatenate(([before[0] if before else -1], keys))
            for at in np.flatnonzero((keys % 2 == 1) & (around[:-1] == keys - 1)).tolist():  # from induced ones to seeds
                other = int(positions[at - 1]) if at else before[1]
                shared[at] = min(_run(text, int(positions[at]), cap), _run(text, other, cap))
            before = int(keys[-1]), int(positions[-1])
            new = prefixes.of(shared, places, left_code[places])
        yield positions, shared, keys % 2 == 0
        if len(places):
            queue.push((2 * left_code[places], left[places], new))


def _run(text: np.ndarray, at: int, cap: int) -> int:
    near = text[at:at + cap]
    other = np.flatnonzero(near != near[0])
    return int(other[0]) if len(other) else len(near)


def _rising(text: np.ndarray, held: int) -> np.ndarray:
    out = space(len(text), np.bool_, 8 * held)
    out[-1] = carry = True
    for until in range(len(text) - 1, 0, -BLOCK):
        first = max(0, until - BLOCK)
        here, right = text[first:until], text[first + 1:until + 1]
        known = np.flatnonzero(here != right)
        nearest = np.searchsorted(known, np.arange(until - first))
        grows = np.concatenate(((here < right)[known], [carry]))
        out[first:until] = grows[nearest]
        carry = bool(out[first])
    return out


def _induced(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray, shared: np.ndarray, cap: int, held: int) -> Iterator:
    """Both scans; yields all suffixes but the last character, in descending order, with their shared prefixes."""
    n = len(text) - int(np.count_nonzero(rising))
    falling, values, at = space(n, np.int64, held), space(n + 1, np.uint8, 8 * held), 0
    parts = ((np.array(seeds[i:i + BLOCK]), np.array(shared[i:i + BLOCK])) for i in range(0, len(seeds), BLOCK))
    for positions, prefix, induced in _scan(text, rising, True, parts, cap, held):
        m = int(np.count_nonzero(induced))
        falling[at:at + m], values[at:at + m] = positions[induced], prefix[induced]
        at += m
    back = ((np.array(falling[max(0, i - BLOCK):i][::-1]), np.array(values[max(0, i - BLOCK) + 1:i + 1][::-1])) for i in range(n, 0, -BLOCK))
    yield from _scan(text, rising, False, back, cap, held)


def _seed_order(text: np.ndarray, rising: np.ndarray, held: int) -> np.ndarray:
    """The seeds of ``text`` in the order of their suffixes."""
    seeds = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    number, differ = _numbered_stretches(text, rising, seeds, held)
    if differ:
        found = space(len(seeds), np.int64, held)
        found[number] = seeds
        return found
    return seeds[_whole_order(number, held)]


def _numbered_stretches(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray, held: int) -> tuple[np.ndarray, bool]:
    """Numbers the stretches from each seed to the next by their order, equal ones alike.

    Also tells whether all of them differ. As many characters as fit into a 63-bit key,
    with their directions, go through the queue; only stretches that are equal so far
    are compared further.
    """
    bits = (2 * int(text.max()) + 1).bit_length()
    chars = max(1, 62 // bits)
    until = np.append(seeds[1:], len(text) - 1)  # a stretch includes the first character of the next

    def key(which: np.ndarray, step: int) -> np.ndarray:
        out = np.zeros(len(which), dtype=np.int64)
        for k in range(step, step + chars):
            at = seeds[which] + k
            inside = at <= until[which]
            at = np.where(inside, at, 0)
            out = (out << bits) | np.where(inside, 2 * text[at].astype(np.int64) + rising[at], 0)
        return out

    queue = Queue(held)
    for at in range(0, len(seeds), BLOCK):
        which = np.arange(at, min(at + BLOCK, len(seeds)))
        queue.push((key(which, 0), which, np.zeros(len(which), dtype=np.uint8)))
    number, used, parts = space(len(seeds), np.int64, held), 0, []
    while True:
        rows = queue.pop()
        if parts and (rows is None or (sum(len(p[0]) for p in parts) >= BLOCK // 4 and rows[0][0] != parts[-1][0][-1])):
            keys, which = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
            group = np.cumsum(np.append(0, keys[1:] != keys[:-1]))
            open_, step = _tied(group), chars
            open_ = open_[(seeds[which] + step <= until[which])[open_]]
            while len(open_):
                order = np.lexsort((key(which[open_], step), group[open_]))
                which[open_] = which[open_][order]
                more = key(which[open_], step)
                new = np.zeros(len(group), dtype=np.int64)
                new[open_[1:]] = (more[1:] != more[:-1]) & (np.diff(group[open_]) == 0)
                group = group + np.cumsum(new)
                step += chars
                open_ = open_[np.isin(open_, _tied(group), assume_unique=True)]
                open_ = open_[seeds[which[open_]] + step <= until[which[open_]]]
            number[which] = used + group
            used += int(group[-1]) + 1
            parts = []
        if rows is None:
            return number, used == len(seeds)
        parts.append(rows)


def _tied(group: np.ndarray) -> np.ndarray:
    """Places whose neighbour is in the same group."""
    same = group[1:] == group[:-1]
    return np.flatnonzero(np.append(same, False) | np.append(False, same))


def _order_by_doubling(text: np.ndarray) -> np.ndarray:
    """All suffixes of ``text`` in ascending order, in memory.

    Suffixes in order of their first n characters are put in order of their first 2n by
    the rank of the suffix n characters on. Only those still equal are sorted again.
    """
    order, rank = np.argsort(text), np.empty(len(text), dtype=np.int64)
    group, places, step = text[order].astype(np.int64), np.arange(len(text)), 1
    while len(places):
        opens = np.append(True, group[1:] != group[:-1])
        rank[order[places]] = places[np.flatnonzero(opens)][np.cumsum(opens) - 1]
        places = places[~(opens & np.append(opens[1:], True))]
        here = order[places]
        group = rank[here] * len(text) + rank[here + step]  # equal ones end before the last character, which is the only 0
        sort = np.argsort(group)
        order[places], group = here[sort], group[sort]
        step *= 2
    return order


def _whole_order(text: np.ndarray, held: int) -> np.ndarray:
    """All suffixes of ``text`` in ascending order."""
    if len(text) <= held:
        return _order_by_doubling(text)
    rising = _rising(text, held)
    seeds = _seed_order(text, rising, held)
    out, at = space(len(text), np.int64, held), len(text)
    for positions, _, _ in _induced(text, rising, seeds, np.zeros(len(seeds), dtype=np.uint8), 0, held):
        out[at - len(positions):at] = positions[::-1]
        at -= len(positions)
    out[0] = len(text) - 1
    return out


def _seed_prefixes(text: np.ndarray, seeds: np.ndarray, cap: int) -> np.ndarray:
    """How many characters each seed shares with the one before it."""
    shared = np.zeros(len(seeds), dtype=np.int64)
    several = 8 // text.itemsize  # characters compared at once
    words = -(-cap // several)
    fit = len(text) - words * several + 1  # places with that many words from there on
    if fit > 0:
        starts = np.ndarray((fit, words), dtype=np.uint64, buffer=text, strides=(text.itemsize, 8))
        for n in range(1, len(seeds), 1 << 13):
            at = seeds[n - 1:n + (1 << 13)]
            inside, found = at < fit, starts[np.minimum(at, fit - 1)]
            differ = np.ones((len(at) - 1, words + 1), dtype=bool)
            np.not_equal(found[1:], found[:-1], out=differ[:, :-1])
            shared[n:n + len(differ)] = np.where(inside[1:] & inside[:-1], several * differ.argmax(axis=1), 0)
    open_ = 1 + np.flatnonzero(shared[1:] < cap)
    while len(open_):
        a, b = seeds[open_] + shared[open_], seeds[open_ - 1] + shared[open_]
        open_ = open_[text[a] == text[b]]  # they differ at the last character, which is the only 0
        shared[open_] += 1
        open_ = open_[shared[open_] < cap]
    return np.minimum(shared, cap).astype(np.uint8)


def descending_suffixes(text: np.ndarray, cap: int, held: int = 1 << 22) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Suffixes of ``text`` from the greatest down, in blocks.

    ``text`` holds small whole numbers and ends with the only 0. Each suffix comes with
    the number of characters it shares with the one before it, up to ``cap`` (at most
    255). The last character alone is left out.
    """
    if len(text) < 2:
        return
    rising = _rising(text, held)
    seeds = _seed_order(text, rising, held)
    for positions, shared, _ in _induced(text, rising, seeds, _seed_prefixes(text, seeds, cap), cap, held):
        yield positions, shared
