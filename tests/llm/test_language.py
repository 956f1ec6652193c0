"""Language identification: exact recursions, held-out accuracy and odd rows."""

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from txwarehouse.llm import language as lg


def test_forward_backward_equals_all_labellings(monkeypatch):
    monkeypatch.setattr(lg, "_BLOCK", 4)
    rng = np.random.default_rng(1)
    scores, steps = rng.normal(0, 2, (11, 3)), rng.normal(0, 1, (3, 3))
    resets = np.isin(np.arange(11), [0, 5, 6])
    want, pairs = np.zeros((11, 3)), np.zeros((3, 3))
    for a, b in ((0, 5), (5, 6), (6, 11)):
        weights = {s: np.exp(sum(scores[a + i, k] for i, k in enumerate(s)) + sum(steps[x] for x in itertools.pairwise(s)))
                   for s in itertools.product(range(3), repeat=b - a)}
        for s, w in weights.items():
            for i, k in enumerate(s):
                want[a + i, k] += w / sum(weights.values())
            for x in itertools.pairwise(s):
                pairs[x] += w / sum(weights.values())
    got, expected = lg.forward_backward(scores, steps, resets)
    assert np.allclose(got, want) and np.allclose(expected, pairs)


def test_code_switched_text_is_labelled_word_by_word():
    one, two = "the house and the tree ", "das haus und der baum "
    model = lg.fit([one * 5, two * 5] * 4, ["en", "de"] * 4)
    share = next(iter(model.shares([one * 6 + two * 2])))
    assert share[model.languages.index("en")] == pytest.approx(0.75, abs=0.05)
    long = list(model.predict([one * 40_000, "haus"]))
    assert [lang for lang, _ in long] == ["en", "de"]


def test_held_out_accuracy(spark, sf_mid):
    got = lg.document_languages(spark, sf_mid)
    truth = spark.read.parquet(os.path.join(sf_mid, "documents.parquet")).select("doc_id", "lang", "text")
    row = got.join(truth, "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert row[0] >= 0.95 and 0 <= row[1] <= row[2] <= 1


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, "en", 1), (2, "", "en", 1), (3, "12 ?!", None, 1), (None, "the house", None, 1), (5, "the house", "en", 1)],
                               "doc_id long, text string, lang string, score int")
    texts = lg.training_texts(df)
    assert set(texts) <= {("the house", "en"), ("", "en")}  # the fold of its id decides
    model = lg.fit(["the house"], ["en"])
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in lg.identify_languages(df, model).collect()}
    assert got == {1: ("und", 1), 2: ("und", 1), 3: ("und", 1), None: ("en", 1), 5: ("en", 1)}
    assert {r["lang_pred"] for r in lg.identify_languages(df, lg.fit([], [])).collect()} == {"und"}
    assert lg.identify_languages(df.limit(0), model).collect() == []


def test_every_language_is_learned(spark):
    """Each made-up language has its own word; there are far more than usual."""
    names = [f"{a}{b}" for a in "abcdefgh" for b in "klmnopqr"]
    rows = [(i, f"{names[i % 64] * 3} {names[i % 64]}x", names[i % 64]) for i in range(64 * 12)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    texts = lg.training_texts(df)
    assert {k for _, k in texts} == set(names) and lg.crowding(4) == 1 < lg.crowding(64)
    got = lg.identify_languages(df, lg.fit([t for t, _ in texts], [k for _, k in texts])).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in got) >= 0.95 * len(got)
