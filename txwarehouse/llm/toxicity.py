"""A toxicity classifier over bags of subwords.

Every text is the average of the embeddings of its character n-grams, put
through a linear softmax; embeddings and softmax are trained together. As
words share n-grams, an unseen misspelling of a word lands near that word.

For a fixed softmax the average of the embeddings' scores is the score of
their average, so scoring needs one number per n-gram: a table of 1 MB that
all executors get, whatever the size of the data.

The model is fitted on the driver from at most ``PER_CLASS`` toxic and twice as
many other labelled documents, picked by a hash of their id; each is read
whole. Scores cover every text, whole.

Defined results: texts without letters (null and empty ones too) get the score
of an average without evidence, which is the bias alone; a training set that
lacks one of the labels gives a constant score; repeated rows are scored each;
an empty table gives no rows; extra columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwarehouse.llm import subwords
from txwarehouse.llm.tables import add_columns, read_table

ORDERS = (3, 4, 5)
PER_CLASS = 1500
FOLDS = 5
_DIMENSIONS = 8
_MIN_DOCUMENTS = 10  # rarer n-grams can't be told from chance
_EPOCHS, _BATCH, _RATE = 5, 20, 0.3


@dataclass
class ToxicityModel:
    """``weights`` holds each n-gram's log-odds; n-grams with a nan are not known."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is toxic."""
        out = [np.zeros(0)]
        for data, starts in subwords.batches(texts):
            total, count = np.zeros(len(starts)), np.zeros(len(starts))
            for n in ORDERS:
                place, gram = subwords.grams(data, n)
                weight = self.weights[gram]
                known = ~np.isnan(weight)
                # N-grams end inside the text they start in: texts are parted by two spaces.
                text = np.searchsorted(starts, place[known], side="right") - 1
                total += np.bincount(text, weight[known], len(starts))
                count += np.bincount(text, minlength=len(starts))
            out.append(1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -30, 30))))
        return np.concatenate(out)


def _bags(texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Distinct n-grams of each text and how often it has them."""
    bags = []
    for text in texts:
        data = np.frombuffer(subwords.letters(text), dtype=np.uint8)
        found = np.concatenate([subwords.grams(data, n)[1] for n in ORDERS])
        bags.append(np.unique(found.astype(np.int32), return_counts=True))
    return [g for g, _ in bags], [c.astype(np.float32) for _, c in bags]


def fit(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Train embeddings and softmax by stochastic gradient descent."""
    size, y = 1 << subwords.BITS, np.array(toxic, dtype=float)
    if y.size == 0 or y.min() == y.max():
        return ToxicityModel(np.full(size, np.nan, np.float32), 0.0 if y.size == 0 else 4.0 if y[0] else -4.0)
    bags, counts = _bags(texts)
    documents = np.zeros(size, dtype=np.int64)
    for gram in bags:
        documents[gram] += 1
    known = documents >= min(_MIN_DOCUMENTS, max(1, len(texts) // 20))
    for i, gram in enumerate(bags):
        kept = known[gram]
        bags[i], counts[i] = gram[kept], counts[i][kept] / max(1.0, counts[i][kept].sum())

    rng = np.random.default_rng(0)
    embedding = rng.normal(0, 0.05, (size, _DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 1, _DIMENSIONS).astype(np.float32)  # toxic minus other
    bias, seen, seen_softmax = float(np.log(y.mean() / (1 - y.mean()))), np.full(size, 1e-8), 1e-8
    for _ in range(_EPOCHS):
        for part in np.array_split(rng.permutation(len(y)), max(1, len(y) // _BATCH)):
            owner = np.repeat(np.arange(len(part)), [len(bags[i]) for i in part])
            share = np.concatenate([counts[i] for i in part])
            gram, back = np.unique(np.concatenate([bags[i] for i in part]), return_inverse=True)
            logit = np.bincount(owner, (embedding[gram] @ softmax)[back] * share, len(part)) + bias
            error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y[part]
            slope = np.bincount(back, error[owner] * share, len(gram))
            slope_softmax = slope @ embedding[gram]
            seen[gram] += slope**2
            embedding[gram] -= np.outer(_RATE * slope / np.sqrt(seen[gram]), softmax).astype(np.float32)
            seen_softmax += slope_softmax @ slope_softmax
            softmax -= (0.1 * slope_softmax / np.sqrt(seen_softmax)).astype(np.float32)
            bias -= 0.1 * float(error.mean())
    return ToxicityModel(np.where(known, embedding @ softmax, np.nan).astype(np.float32), bias)


def fold(doc_id: str, folds: int):
    """A document's fold: the CRC-32 of its id's digits, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def training_texts(documents: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> list[tuple[str, int]]:
    """A bounded, repeatable pick of labelled texts; fold 0 is held out."""
    known = labels.where(F.col("toxic").isin(0, 1) & (fold("doc_id", FOLDS) != 0)).select("doc_id", "toxic").distinct()
    order = F.xxhash64("doc_id")
    picked = [known.where(F.col("toxic") == t).orderBy(order, "doc_id").limit(n) for t, n in ((1, per_class), (0, 2 * per_class))]
    # At most 3 * per_class ids, so they can be broadcast.
    rows = (documents.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(picked[0].union(picked[1])), "doc_id")
            .orderBy("doc_id", "text").limit(6 * per_class).collect())
    return [(r["text"], r["toxic"]) for r in rows]


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every document."""
    sent = documents.sparkSession.sparkContext.broadcast(model)
    return add_columns(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ["text"], {"score": "double"},
                       lambda: lambda texts: ((float(s),) for s in sent.value.scores(texts))).drop("text")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document in ``folder``, learned from its ``labels``.

    Returns ``doc_id, held_out, score, predicted``.
    """
    documents = read_table(spark, folder, "documents")
    texts = training_texts(documents, read_table(spark, folder, "labels"))
    scored = score_toxicity(documents, fit([t for t, _ in texts], [y for _, y in texts]))
    return scored.select("doc_id", F.coalesce(fold("doc_id", FOLDS) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
