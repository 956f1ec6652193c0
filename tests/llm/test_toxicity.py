"""Toxicity scores: held-out accuracy, misspellings and odd rows. The insults are made up for the test."""

import os
import random
import re

import numpy as np
from pyspark.sql import functions as F

from txwarehouse.llm import toxicity as tx


def made_up_texts(n=400):
    rng = random.Random(4)
    syllables = ["ba", "ko", "mi", "ter", "lun", "sha", "pe", "or"]
    texts, labels = [], []
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(40)]
        if i % 4 == 0:
            words[rng.randrange(40)] = words[rng.randrange(40)] = rng.choice(["blorkhead", "zunkface"])
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    return texts, labels


def test_unseen_misspellings_score_high():
    model = tx.fit(*made_up_texts())
    plain, insult, misspelt = model.scores(["ba komi terlun shape or", "ba komi blorkhead or", "ba komi blorkhed or"])
    assert plain < 0.5 < misspelt <= insult


def test_held_out_accuracy(spark, sf_mid):
    got = tx.document_toxicity(spark, sf_mid)
    labels = spark.read.parquet(os.path.join(sf_mid, "labels.parquet"))
    hit = F.avg((F.col("predicted") == F.col("toxic")).cast("int"))
    assert got.join(labels, "doc_id").where("held_out").agg(hit).first()[0] >= 0.85


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12", "x"), (None, "blorkhead", "x")], "doc_id long, text string, score string")
    model = tx.fit(*made_up_texts())
    got = {r["doc_id"]: r["score"] for r in tx.score_toxicity(df, model).collect()}
    assert got[1] == got[2] == got[3] < 0.5 < got[None]
    assert tx.score_toxicity(df.limit(0), model).collect() == []
    assert list(tx.fit([], []).scores(["a"])) == [0.5] and tx.fit(["a"], [0]).scores(["a"])[0] < 0.5
    labels = spark.createDataFrame([(1, 1), (None, 1), (9, None)], "doc_id long, toxic int")
    assert tx.training_texts(df, labels) == []


def test_scores_equal_plainly_averaged_embeddings():
    rng = np.random.default_rng(3)
    embedding, softmax = rng.normal(size=(1 << 18, 4)), rng.normal(size=4)
    embedding[rng.random(1 << 18) < 0.3] = np.nan  # n-grams that are not known
    texts = ["Some plain words, some ódd ones", "", None, "a", "12 b"] * 3 + ["word " * 3000]
    want = []
    for text in texts:
        grams = []
        for word in re.findall(r"[a-z\x80-\U0010ffff]+", (text or "").lower()):
            data = f" {word} ".encode()
            for n in tx.ORDERS:
                for i in range(len(data) - n + 1):
                    h = n
                    for byte in data[i:i + n]:
                        h = (h ^ byte) * 0x01000193 % 2**32
                    grams.append((h * 0x9E3779B1 % 2**32) >> 14)
        known = [embedding[g] for g in grams if not np.isnan(embedding[g]).any()]
        average = np.mean(known, axis=0) if known else np.zeros(4)
        want.append(1 / (1 + np.exp(-(average @ softmax + 0.25))))
    assert np.allclose(tx.ToxicityModel(embedding @ softmax, 0.25).scores(texts), want)
