"""Tokens per section against a plain count over token spans."""

import base64
import os

import pytest

from txwarehouse.llm import token_counts as tc

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def brute(text):
    """The same rule, token by token and byte by byte."""
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    encoding = tiktoken.Encoding("own", pat_str=tc.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    sections = text.encode().splitlines(keepends=True) if text else []
    of_byte = [k for k, s in enumerate(sections) for _ in s]
    counts, at, crossing = [0] * len(sections), 0, 0
    for token in encoding.encode_ordinary(text or ""):
        covered = of_byte[at:at + len(encoding.decode_single_token_bytes(token))]
        at += len(covered)
        counts[max(sorted(set(covered)), key=covered.count)] += 1
        crossing += len(set(covered)) > 1
    return sum(counts), counts, crossing


def test_counts_equal_brute_force(spark):
    texts = [None, "", "\n", "one line", "a\nb", "a \n\n\n  b\n", "ñandú 😀\n😀", "tab\t\n\t\n\t\tend\n\n", "x" * 3000 + "\n" * 40]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "a\nb"), (4, "a\nb")]
    df = spark.createDataFrame([(d, t, 5) for d, t in rows], "doc_id long, text string, n_tokens int")
    got = sorted(map(tuple, tc.count_section_tokens(df).collect()), key=str)
    assert got == sorted([(d, *brute(t)) for d, t in rows], key=str)
    assert any(crossing for *_, crossing in got)
    assert tc.count_section_tokens(df.limit(0)).collect() == []
