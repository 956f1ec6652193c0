"""Language of texts, word by word, with a linear-chain conditional random field.

Each word gets a score per language from its prefixes, suffixes and inner
character n-grams and from a lexicon of whole words; learned transition scores
say how readily a text changes its language between two words. Forward-backward
gives every word's language probabilities in the light of the words around it.
So a name or a borrowed word doesn't mislead, while a foreign passage is seen
as one.

The recursions run over all words of a batch at once: the chain is cut into
blocks, each block's effect is a small matrix, and these are chained first.
One very long text hence costs what many short ones cost.

The word shares of a text always add up to 1, also in a language that the model
never saw. Such a text shows by its letters instead: few of its groups of three
occur in any training text.

The model is fitted on the driver from at most ``PER_LANGUAGE`` whole documents
per language, picked by a hash of their id. Every language is learned: memory stays
bounded as texts and hashed features get fewer when there are many languages. The texts are chained in random order,
which makes code-switched text with known labels to learn transitions from.

Defined results: a null text, and one without letters, is ``und`` with score 0;
without any training rows all texts are ``und``; repeated rows are judged each;
an empty table gives no rows; extra columns are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txwarehouse.llm import subwords
from txwarehouse.llm.tables import add_columns, free_name, read_table

UNDETERMINED = "und"
PER_LANGUAGE = 150
MANY_LANGUAGES = 16  # with more, each has fewer texts; with four times as many, the model has fewer features
FOLDS, HELD_OUT = 4, 2
ORDERS = (2, 3, 4)
_ITERATIONS, _RATE, _BLOCK = 25, 0.5, 128
_SEEN_ORDER, _SEEN_BITS = 3, 22

_LETTER = re.compile(r"[^\W\d_]")


@dataclass
class LanguageModel:
    """``weights``: one row of language scores per hashed feature; ``seen``: which letter groups the training texts have."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    seen: np.ndarray

    def word_scores(self, data: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Scores of each word; ``begin`` holds the place of the space before it."""
        features, kind = distinct_words(data, begin)
        return self.score_features(features, int(kind.max()) + 1)[kind]

    def score_features(self, features: list[tuple[np.ndarray, np.ndarray]], words: int) -> np.ndarray:
        total = np.zeros((words, len(self.languages)), dtype=np.float32)
        for word, feature in features:
            first = np.flatnonzero(np.diff(word, prepend=-1))
            if len(first):
                total[word[first]] += np.add.reduceat(self.weights[feature & (len(self.weights) - 1)], first, axis=0)
        return total

    def shares(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The expected share of each language among the words of each text."""
        for data, starts in subwords.batches(texts):
            begin, first = word_places(data, starts)
            words = np.diff(np.append(first, len(begin)))
            some = np.flatnonzero(words)
            share = np.zeros((len(starts), len(self.languages)))
            if len(some):
                resets = np.zeros(len(begin), dtype=bool)
                resets[first[some]] = True
                posterior, _ = forward_backward(self.word_scores(data, begin), self.transitions, resets)
                share[some] = np.add.reduceat(posterior, first[some], axis=0) / words[some, None]
            yield from share

    def familiar_share(self, text: str) -> float:
        """The share of a text's letter groups that occur in the training texts."""
        groups = letter_groups(np.frombuffer(subwords.letters(text), dtype=np.uint8))
        return float(self.seen[groups].mean()) if len(groups) else 1.0

    def predict(self, texts: list[str | None], min_familiar: float = 0.0) -> Iterator[tuple[str, float]]:
        """The main language of each text and the share of its words in it.

        Texts with a smaller familiar share than ``min_familiar`` are undetermined.
        """
        for text, share in zip(texts, self.shares(texts) if self.languages else texts):
            if not self.languages or not text or not _LETTER.search(text) or (min_familiar and self.familiar_share(text) < min_familiar):
                yield UNDETERMINED, 0.0
            else:
                best = int(np.argmax(share))
                yield self.languages[best], float(min(1.0, share[best]))


def letter_groups(data: np.ndarray) -> np.ndarray:
    return subwords.grams(data, _SEEN_ORDER, _SEEN_BITS)[1]


def word_places(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of the space before each word, and each text's first word."""
    space = data == 32
    begin = np.flatnonzero(space[:-1] & ~space[1:])
    return begin, np.searchsorted(begin, starts)


def distinct_words(data: np.ndarray, begin: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Features of each distinct word, and which distinct word each word is.

    Features come as one (word, feature) pair of arrays, in order of words, for
    each kind: n-grams by length, then the whole word for the lexicon.
    """
    place = np.arange(len(data)) - np.repeat(begin, np.diff(np.append(begin, len(data))))  # texts begin with a space
    value = (data.astype(np.uint64) + np.uint64(257) * place.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    value = (value ^ (value >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    value[data == 32] = 0
    whole, example, kind = np.unique(np.add.reduceat(value, begin), return_index=True, return_inverse=True)

    length = np.diff(np.append(begin, len(data)))[example]
    head = np.concatenate(([0], np.cumsum(length)[:-1]))
    text = data[np.arange(length.sum()) + np.repeat(begin[example] - head, length)]
    text = np.append(text, np.uint8(32))  # the last word ends with a space too
    word_at = np.repeat(np.arange(len(whole)), length)
    features = []
    for n in ORDERS:
        at, gram = subwords.grams(text, n)
        features.append((word_at[at], gram))
    features.append((np.arange(len(whole)), (whole >> np.uint64(64 - subwords.BITS)).astype(np.uint32)))
    return features, kind


def forward_backward(scores: np.ndarray, transitions: np.ndarray, resets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each word, and expected transition counts.

    ``resets`` marks the words that begin a new chain.
    """
    n, labels = scores.shape
    blocks = -(-n // _BLOCK)
    step = np.exp(transitions - transitions.max())
    local = np.ones((blocks * _BLOCK, labels))
    local[:n] = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))
    local = np.ascontiguousarray(local.reshape(blocks, _BLOCK, labels).transpose(1, 0, 2))  # by place in the block
    new = np.ones(blocks * _BLOCK, dtype=bool)  # what follows the last word doesn't bear on it
    new[:n] = resets
    new = [np.flatnonzero(x) for x in new.reshape(blocks, _BLOCK).T]

    # What each block does to the message that enters it.
    effect = np.tile(np.eye(labels), (blocks, 1, 1))
    for k in range(_BLOCK):
        after = (effect.reshape(-1, labels) @ step).reshape(effect.shape)
        after[new[k]] = effect[new[k]].sum(axis=2, keepdims=True)
        effect = after * local[k][:, None, :]
        if k % 8 == 7:
            effect /= effect.max(axis=(1, 2), keepdims=True)
    enter, leave = np.ones((blocks, labels)), np.ones((blocks, labels))
    for b in range(1, blocks):
        message = enter[b - 1] @ effect[b - 1]
        enter[b] = message / message.sum()
    for b in range(blocks - 2, -1, -1):
        message = effect[b + 1] @ leave[b + 1]
        leave[b] = message / message.sum()

    ahead, behind = np.empty_like(local), np.empty_like(local)
    message = enter
    for k in range(_BLOCK):
        message = message @ step
        message[new[k]] = 1.0
        message *= local[k]
        if k % 8 == 7:
            message /= message.sum(axis=1, keepdims=True)
        ahead[k] = message
    message = leave
    for k in range(_BLOCK - 1, -1, -1):
        behind[k] = message
        message = (message * local[k]) @ step.T
        message[new[k]] = 1.0
        if k % 8 == 0:
            message /= message.sum(axis=1, keepdims=True)
    ahead, behind, local = (x.transpose(1, 0, 2).reshape(-1, labels)[:n] for x in (ahead, behind, local))
    posterior = ahead * behind
    posterior /= posterior.sum(axis=1, keepdims=True)
    joined = np.flatnonzero(~resets[1:]) + 1
    right = local[joined] * behind[joined]
    weight = 1 / ((ahead[joined - 1] @ step) * right).sum(axis=1)
    return posterior, (ahead[joined - 1] * weight[:, None]).T @ right * step


def fit(texts: list[str], langs: list[str]) -> LanguageModel:
    """Maximise the likelihood of the word labels of texts chained in random order."""
    languages = sorted(set(langs))
    size = (1 << subwords.BITS) // max(1, crowding(len(languages)) // 4)
    model = LanguageModel(languages, np.zeros((size, len(languages)), np.float32), np.zeros((len(languages),) * 2),
                          np.zeros(1 << _SEEN_BITS, dtype=bool))
    order = np.random.default_rng(0).permutation(len(texts))
    data = np.frombuffer(b"".join(subwords.letters(texts[i]) for i in order) or b" ", dtype=np.uint8)
    starts = np.concatenate(([0], np.cumsum([len(subwords.letters(texts[i])) for i in order])))[:-1].astype(np.int64)
    begin, first = word_places(data, starts)
    if not len(begin):
        return LanguageModel([], model.weights, model.transitions, model.seen)
    model.seen[letter_groups(data)] = True
    label = np.repeat([languages.index(langs[i]) for i in order], np.diff(np.append(first, len(begin))))
    truth = np.eye(len(languages))[label]
    observed = np.zeros_like(model.transitions)
    np.add.at(observed, (label[:-1], label[1:]), 1)
    features, kind = distinct_words(data, begin)
    kinds = int(kind.max()) + 1
    resets = np.zeros(len(begin), dtype=bool)
    resets[0] = True

    seen, seen_steps = np.full(model.weights.shape, 1e-4), np.full(observed.shape, 1e-4)
    for _ in range(_ITERATIONS):
        posterior, expected = forward_backward(model.score_features(features, kinds)[kind], model.transitions, resets)
        error = truth - posterior
        for k in range(len(languages)):
            of_word = np.bincount(kind, error[:, k], kinds)
            slope = sum(np.bincount(f & (size - 1), of_word[w], size) for w, f in features) - 0.01 * model.weights[:, k]
            seen[:, k] += slope**2
            model.weights[:, k] += _RATE * slope / np.sqrt(seen[:, k])
        slope = observed - expected - 0.01 * model.transitions
        seen_steps += slope**2
        model.transitions += _RATE * slope / np.sqrt(seen_steps)
    return model


def crowding(languages: int) -> int:
    """1 for up to ``MANY_LANGUAGES`` languages, then the next power of two of their multiple."""
    return 1 << max(0, (languages - 1) // MANY_LANGUAGES).bit_length()


def training_texts(documents: DataFrame, per_language: int = PER_LANGUAGE) -> list[tuple[str, str]]:
    """A bounded, repeatable pick of texts with a known language; one fold is held out.

    Documents are ranked within each language in one pass. Every task passes on only
    its own first ``per_language`` ids of a language, so a common one isn't gathered.
    """
    part = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(FOLDS))
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (part != HELD_OUT)).select("doc_id", "lang")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = known.withColumn("rank", rank).where(F.col("rank") <= per_language).select("doc_id", "lang", "rank").collect()
    if not chosen:
        return []
    languages = len({r["lang"] for r in chosen})
    few = max(1, per_language // crowding(languages) ** 2)
    picked = {(r["doc_id"], r["lang"]) for r in chosen if r["rank"] <= few}
    # At most per_language ids for each language, so they can be broadcast.
    ids = documents.sparkSession.createDataFrame(sorted(picked), documents.select("doc_id", "lang").schema)
    rows = (documents.select("doc_id", "lang", "text").where("text is not null")
            .join(F.broadcast(ids), ["doc_id", "lang"]).orderBy("doc_id", "text")
            .limit(2 * few * languages).collect())
    return [(r["text"], r["lang"]) for r in rows]


def identify_languages(documents: DataFrame, model: LanguageModel, min_familiar: float = 0.0) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``.

    With ``min_familiar``, a text is ``und`` unless at least this share of its
    letter groups occurs in the training texts.
    Columns that already have such a name keep it; the new one then ends in an underscore.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)
    return add_columns(documents, ["text"], {free_name(documents, "lang_pred"): "string", free_name(documents, "score"): "double"},
                       lambda: lambda texts: sent.value.predict(texts, min_familiar))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document in ``folder``: ``doc_id, held_out, lang_pred, score``."""
    documents = read_table(spark, folder, "documents")
    texts = training_texts(documents)
    found = identify_languages(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"),
                               fit([t for t, _ in texts], [k for _, k in texts]))
    part = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(FOLDS))
    return found.select("doc_id", F.coalesce(part == HELD_OUT, F.lit(False)).alias("held_out"), "lang_pred", "score")
