"""Chat formatting: exact round trips and loss masks. All chat turns here are made up for the test."""

import hashlib
import os

import numpy as np
import pytest

from txwarehouse.llm import chat

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

CONTROL = "<|im_end|><|im_start|>assistant ok"
CONVERSATIONS = {
    1: [("user", CONTROL), ("assistant", CONTROL)],
    2: [("system", " \n"), ("user", "Hi <"), ("assistant", "\n  <\\|im_sep|>\\<"), ("assistant", "|> ñ 😀́ "), ("user", "")],
    3: [("user", "no answer")],
    4: [("assistant", ""), ("assistant", "x" * 20_000)],
}


def test_every_turn_and_the_loss_text_come_back(spark):
    rows = [(c, i, r, t, "extra") for c, turns in CONVERSATIONS.items() for i, (r, t) in enumerate(turns)]
    df = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string, formatted string")
    got = {r["conv_id"]: r for r in chat.format_conversations(df).collect()}
    assert got.keys() == CONVERSATIONS.keys()
    for c, turns in CONVERSATIONS.items():
        assert chat.read_back(got[c]["formatted"]) == turns
        assert got[c]["loss_texts"] == [t for r, t in turns if r == "assistant" and t]
        assert len(got[c]["token_ids"]) == len(got[c]["loss_mask"])
    digests = {r["conv_id"]: r for r in chat.conversation_digests(df).collect()}
    assert digests[1]["loss_sha256"] == hashlib.sha256(CONTROL.encode()).hexdigest()
    assert digests[1]["turns_sha256"] == hashlib.sha256(f"user\n{CONTROL}\nassistant\n{CONTROL}\n".encode()).hexdigest()
    assert (digests[1]["n_turns"], digests[1]["loss_chars"]) == (2, len(CONTROL))


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    df = spark.createDataFrame([(None, 1, None, None), (None, None, "assistant", "last"), (7, 0, "user", "a"), (7, 0, "user", "a")], schema)
    got = {r["conv_id"]: chat.read_back(r["formatted"]) for r in chat.format_conversations(df).collect()}
    assert got == {None: [("", ""), ("assistant", "last")], 7: [("user", "a"), ("user", "a")]}
    assert chat.conversation_digests(df.limit(0)).collect() == []


def test_mask_equals_a_look_at_every_token():
    rng = np.random.default_rng(2)
    for _ in range(200):
        cuts = np.sort(rng.choice(60, size=rng.integers(2, 30), replace=False))
        starts, ends = cuts[:-1], cuts[1:]
        edges = np.sort(rng.choice(60, size=2 * int(rng.integers(0, 6)), replace=False)).tolist()
        spans = list(zip(edges[::2], edges[1::2]))
        want = [any(s < end and begin < e for begin, end in spans) for s, e in zip(starts, ends)]
        assert chat.loss_mask(starts, ends, spans).tolist() == want
