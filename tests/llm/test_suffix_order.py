"""Induced sorting against plain sorting."""

import numpy as np
import pytest

from txwarehouse.llm import suffix_order as so


def check(text, cap, held):
    text = np.array([*text, 0], dtype=np.uint16)
    blocks = list(so.descending_suffixes(text, cap, held))
    found = np.concatenate([b[0] for b in blocks]).tolist() if blocks else []
    shared = np.concatenate([b[1] for b in blocks]).tolist() if blocks else []
    plain = text.tolist()
    expected = sorted(range(len(text) - 1), key=lambda i: plain[i:], reverse=True)
    assert found == expected
    for n in range(1, len(found)):
        a, b = plain[found[n - 1]:], plain[found[n]:]
        same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert shared[n] == min(same, cap)


@pytest.mark.parametrize("held", [8, 1 << 20])  # the small one keeps nearly all rows in files
def test_equals_plain_sorting(monkeypatch, held):
    monkeypatch.setattr(so, "SORTED", 16)
    monkeypatch.setattr(so, "BLOCK", 50)
    rng = np.random.default_rng(4)
    for letters in (1, 2, 3, 20, 200):
        for n in (1, 2, 5, 40, 400):
            check(rng.integers(1, letters + 1, n).tolist(), 7, held)
    check([1] * 150, 100, held)
    check([1, 2] * 100 + [3] + [1, 2] * 100, 100, held)
    check([*b"mississippi" * 20, *b"banana", *b"mississippi" * 15], 100, held)
    passage = rng.integers(1, 30, 130).tolist()
    check(passage + [40] + passage + passage[20:] + [1] + passage, 100, held)


def test_a_single_character_has_no_others():
    assert list(so.descending_suffixes(np.zeros(1, dtype=np.uint16), 9)) == []


def test_repeated_stretches_are_ordered_in_memory_if_they_fit(monkeypatch):
    scans = []
    scan = so._scan
    monkeypatch.setattr(so, "_scan", lambda *args: scans.append(1) or scan(*args))
    passage = np.random.default_rng(5).integers(1, 30, 500).tolist()
    check(passage + [40] + passage, 100, 1 << 20)
    assert len(scans) == 2  # both over the text itself
