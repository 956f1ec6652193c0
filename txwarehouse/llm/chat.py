"""Training text for chat models, with a loss mask over the assistant's words.

A whole conversation is rendered with control marks around every turn and
encoded once, keeping each token's character offsets. The assistant's turns
are character spans of the same string, so the loss mask is an intersection
of two sorted interval lists, found by binary search.

Control strings inside a turn's own text are escaped: every ``<``, any
backslashes and ``|`` get one more backslash before the ``|``. That can be
undone exactly, and leaves ``<|`` to the template alone, so no text can open
or close a turn. The marks are atomic tokens, hence no token covers both a
mark and a turn's text.

Defined results: a null text or role is empty; turns are ordered by turn
number, nulls last, then role and text; repeated rows are repeated turns; rows
with a null conversation id form one conversation; an empty table gives no
rows. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LOSS_ROLE = "assistant"

_OPENING = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(SEPARATOR) + "(.*?)" + re.escape(END), re.S)


def escape(text: str) -> str:
    return _OPENING.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the sorted spans of its assistant texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = START + escape(role) + SEPARATOR, escape(text)
        if role == LOSS_ROLE and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += head, body, END
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns that :func:`render` was given."""
    return [(unescape(r), unescape(t)) for r, t in _TURN.findall(formatted)]


def loss_mask(token_starts: np.ndarray, token_ends: np.ndarray,
              spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens overlap a span. Both lists are sorted; spans are disjoint."""
    if not spans:
        return np.zeros(len(token_starts), dtype=bool)
    starts, ends = np.array(spans).T
    nearest = np.searchsorted(ends, token_starts, side="right")  # first span that ends after the token starts
    return (nearest < len(spans)) & (starts[np.minimum(nearest, len(spans) - 1)] < token_ends)


def masked_texts(formatted: str, token_starts: np.ndarray, token_ends: np.ndarray,
                 mask: np.ndarray) -> list[str]:
    """The unescaped text under each run of masked tokens.

    Tokens that share a character (parts of one multi-byte character) count it once.
    """
    texts, begin, end = [], None, None
    for s, e in zip(token_starts[mask].tolist(), token_ends[mask].tolist()):
        if end is None or s > end:
            if end is not None:
                texts.append(unescape(formatted[begin:end]))
            begin, end = s, e
        end = max(end, e)
    if end is not None:
        texts.append(unescape(formatted[begin:end]))
    return texts


def chat_tokenizer(definition: str):
    """A tokenizer (its JSON definition) that knows the template's marks as single tokens."""
    from tokenizers import AddedToken, Tokenizer
    from tokenizers.processors import ByteLevel

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.post_processor = ByteLevel(trim_offsets=False)  # offsets must cover white space too
    tokenizer.add_special_tokens([AddedToken(m, normalized=False) for m in (START, SEPARATOR, END)])
    return tokenizer


def format_conversations(turns: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Rendered, encoded and masked conversations, one row each.

    ``turns`` has ``conv_id, turn, role, text``. ``tokenizer_file`` is a
    byte-level BPE definition for the ``tokenizers`` library; it defaults to
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names. Returns
    ``conv_id, formatted, token_ids, loss_mask, loss_texts``.

    Rows are sorted within hash partitions and streamed, so a task holds one
    Arrow batch and the conversation it is reading. The definition (a few MB,
    fixed by the tokenizer) is sent to the executors, which need no local file.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        definition = turns.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = chat_tokenizer(definition.value)

        def row(conv_id, said):
            formatted, spans = render(said)
            encoded = tokenizer.encode(formatted, add_special_tokens=False)
            starts, ends = np.array(encoded.offsets, dtype=np.int64).reshape(-1, 2).T
            mask = loss_mask(starts, ends, spans)
            return conv_id, formatted, encoded.ids, mask.tolist(), masked_texts(formatted, starts, ends, mask)

        columns = ["conv_id", "formatted", "token_ids", "loss_mask", "loss_texts"]
        current, said = None, []
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(batch["conv_id"].tolist(), batch["role"], batch["text"]):
                conv_id = None if conv_id is None or conv_id != conv_id else int(conv_id)
                if said and conv_id != current:
                    rows.append(row(current, said))
                    said = []
                current = conv_id
                said.append((role, text))
            if rows:
                yield pd.DataFrame(rows, columns=columns).astype({"conv_id": "Int64"})
        if said:
            yield pd.DataFrame([row(current, said)], columns=columns).astype({"conv_id": "Int64"})

    ordered = (turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                            F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text"))
    return ordered.mapInPandas(
        encode, "conv_id long, formatted string, token_ids array<int>, loss_mask array<boolean>, loss_texts array<string>")


def conversation_digests(turns: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Fingerprints of every formatted conversation, read back from the formatted text.

    Returns ``conv_id, n_turns, turns_sha256`` (of role, newline, text, newline
    per turn), ``loss_chars, loss_sha256`` (of the text under the loss mask),
    ``formatted_chars, n_tokens, loss_tokens``.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            said = [read_back(f) for f in b["formatted"]]
            learned = ["".join(t) for t in b["loss_texts"]]
            yield pd.DataFrame({
                "conv_id": b["conv_id"].astype("Int64"),
                "n_turns": [len(t) for t in said],
                "turns_sha256": [_sha("".join(f"{r}\n{t}\n" for r, t in turns)) for turns in said],
                "loss_chars": [len(t) for t in learned],
                "loss_sha256": [_sha(t) for t in learned],
                "formatted_chars": [len(f) for f in b["formatted"]],
                "n_tokens": b["n_tokens"],
                "loss_tokens": b["loss_tokens"],
            })

    return (format_conversations(turns, tokenizer_file)
            .select("conv_id", "formatted", "loss_texts", F.size("token_ids").cast("long").alias("n_tokens"),
                    F.size(F.filter("loss_mask", lambda m: m)).cast("long").alias("loss_tokens"))
            .mapInPandas(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
                                 " formatted_chars long, n_tokens long, loss_tokens long"))


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
