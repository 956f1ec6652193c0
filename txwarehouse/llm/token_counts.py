"""How many tokens of each document belong to each of its sections.

A document is encoded once, as a whole, because counting the sections
separately gives other tokens at their borders. Token lengths in bytes give
every token's span; sections are spans of the same bytes, so each token finds
its section by binary search. A token that crosses a border goes to the
section that holds most of its bytes, and on a tie to the earlier one; hence
the sections' counts always add up to the document's count.

Defined results: a null or empty text has no tokens and no sections; repeated
rows are counted each; an empty table gives no rows; extra columns are ignored.
"""

from __future__ import annotations

import base64
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwarehouse.llm.tables import add_columns, read_table

# The split pattern that belongs to the rank files of this vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def section_ends(text: bytes) -> np.ndarray:
    """End offsets of the sections of a text: its lines, each with its line break."""
    breaks = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 10) + 1
    return breaks if len(breaks) and breaks[-1] == len(text) else np.append(breaks, len(text))


def attribute(token_ends: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, int]:
    """Tokens per section, and how many tokens crossed a border.

    ``token_ends`` and ``ends`` are ascending end offsets; both cover the
    same range without gaps.
    """
    starts = np.concatenate(([0], token_ends[:-1]))
    first = np.searchsorted(ends, starts, side="right")
    last = np.searchsorted(ends, token_ends, side="left")
    owner = first.copy()
    crossing = np.flatnonzero(last > first)
    for i in crossing.tolist():
        edges = np.concatenate(([starts[i]], ends[first[i]:last[i]], [token_ends[i]]))
        owner[i] = first[i] + int(np.argmax(np.diff(edges)))
    return np.bincount(owner, minlength=len(ends)), len(crossing)


def count_section_tokens(documents: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, section_tokens, crossing_tokens`` for every document.

    ``ranks_file`` is a ``tiktoken`` rank file; it defaults to
    ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names. Its
    ranks (under 1 MB) are sent to the executors.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())

    def start():
        import tiktoken

        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, definition.value.splitlines())}
        lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            lengths[rank] = len(token)
        encoding = tiktoken.Encoding("sections", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

        def count(text: str | None) -> tuple[int, np.ndarray | list, int]:
            if not text:
                return 0, [], 0
            ids = np.array(encoding.encode_ordinary(text), dtype=np.int64)
            return len(ids), *attribute(np.cumsum(lengths[ids]), section_ends(text.encode()))

        return lambda texts: map(count, texts)

    return add_columns(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ["text"],
                       {"n_tokens": "long", "section_tokens": "array<long>", "crossing_tokens": "long"}, start).drop("text")


def document_section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts per section of every document in ``folder``."""
    return count_section_tokens(read_table(spark, folder, "documents"))
