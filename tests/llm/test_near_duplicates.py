"""Near-duplicate components against a brute-force join."""

import random

import numpy as np

from txwarehouse.llm import near_duplicates as nd
from txwarehouse.llm.shingles import ShingleHasher


def shingles(text):
    words = text.encode().lower().split() if text else []
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(rows):
    sets = [shingles(t) for _, t in rows]
    label, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            common = len(a & b)
            if a and b and 100 * common >= 75 * (len(a) + len(b) - common):
                links[i] += 1
                links[j] += 1
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    groups = {}
    for (doc_id, _), k in zip(rows, label):
        if doc_id is not None:
            groups[k] = min(groups.get(k, doc_id), doc_id)
    return [(d, len(s), groups.get(k), n) for (d, _), s, k, n in zip(rows, sets, label, links)]


def made_up_rows(seed=3):
    """Invented texts: copies, copies with changed words, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = [None, "", " \n\t", "one", "ONE", "a b c d", "A  b\nc\td", "a b c d e", "é ü ß", None]
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([4, 6, 9, 40, 120]))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    return [(i * 3 % 997, t) for i, t in enumerate(texts)]


def test_shingle_sets_have_the_right_sizes_and_matches():
    texts = [t for _, t in made_up_rows()]
    hashed, exact = list(ShingleHasher().sets(texts)), [shingles(t) for t in texts]
    assert [len(h) for h in hashed] == [len(s) for s in exact]
    for i in range(0, len(texts), 7):
        for j in range(len(texts)):
            assert len(np.intersect1d(hashed[i], hashed[j])) == len(exact[i] & exact[j])


def test_long_texts_are_hashed_in_pieces_without_a_seam(monkeypatch):
    text = " ".join(f"w{i % 37}x{i % 11}" for i in range(500))
    whole = list(ShingleHasher().sets([text, "a b"]))
    monkeypatch.setattr("txwarehouse.llm.shingles._PIECE_WORDS", 13)
    pieces = list(ShingleHasher().sets([text, "a b"]))
    assert all(np.array_equal(a, b) for a, b in zip(whole, pieces, strict=True))


def test_search_counts_every_link_once_also_across_slices():
    sets = [s for s in ShingleHasher().sets([t for _, t in made_up_rows(8)]) if len(s)]
    n = len(sets)
    copies, cut = np.arange(n) % 3 + 1, np.arange(n) % 2
    near = np.array([[i != j and 7 * len(np.intersect1d(a, b)) >= 3 * (len(a) + len(b)) for j, b in enumerate(sets)] for i, a in enumerate(sets)])
    linked, label = nd.count_links(sets, copies)
    assert linked.tolist() == (near @ copies).tolist()
    assert all(label[i] == label[j] for i, j in np.argwhere(near))
    across, _ = nd.count_links(sets, copies, cut)
    assert across.tolist() == ((near & (cut[:, None] != cut)) @ copies).tolist()
    numbers = [np.array([7, i % 5][i % 2:]) for i in range(n)]
    shared = np.array([[bool(set(a.tolist()) & set(b.tolist())) for b in numbers] for a in numbers])
    assert nd.count_links(sets, copies, None, numbers)[0].tolist() == ((near & ~shared) @ copies).tolist()


def test_components_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_SETS", 4)  # so that blocks are cut into slices
    rows = made_up_rows() + [(None, "a b c d"), (None, "no other has this text"), (5, "a b c d e f g"), (5, "a b c d e f g")]
    df = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, set_id string, leader int")
    got = nd.near_duplicate_components(df).collect()
    assert sorted(map(tuple, got), key=str) == sorted(brute_components(rows), key=str)


def test_empty_table(spark):
    assert nd.near_duplicate_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_rows_without_an_id_meet_only_their_own_text(spark):
    """Near copies without ids are linked like any others. The words are made up for the test."""
    words = [f"w{i}" for i in range(80)]
    rows = [(None, " ".join(words)), (None, " ".join([*words, "more"])), (None, "quite another text of six words"), (4, " ".join(words))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["component_id"] or 0, r["n_links"]) for r in nd.near_duplicate_components(df).collect())
    assert got == [(0, 0), (4, 2), (4, 2), (4, 2)]
