"""The corpus pipeline over rows that the test makes up."""

import random

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_corpus():
    rng = random.Random(9)
    words = {"en": "the and house tree with of water stone".split(), "de": "der und haus baum mit von wasser stein".split()}
    text = lambda lang, n: " ".join(rng.choices(words[lang], k=n)) + " " + "".join(rng.choices("abcdefgh", k=9))
    rows = [(i, text(("en", "de")[i % 2], 60), ("en", "de")[i % 2], f"s{i % 3}", 1) for i in range(120)]
    passage = "one two three four five six seven eight nine ten eleven"
    odd = [(900, rows[3][1], "de", "s0", 1), (901, rows[3][1] + " end", None, None, None), (902, text("en", 60) + " " + passage, "en", "s0", 1),
           (903, None, "en", "s0", 1), (904, "123", None, "s0", 1), (905, text("en", 50), None, None, None), (905, None, None, None, None)]
    return rows + odd, passage


def test_stages_one_after_another(spark, scratch):
    rows, passage = made_up_corpus()
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame(rows, SCHEMA)
    ids = []
    for name, stage in cp.STAGES:
        docs = stage(spark, docs, scratch).checkpoint()
        ids.append({r["doc_id"] for r in docs.collect()})
        if name != "sharding":
            assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    language, duplicates, clean, mixed, sharded = ids
    plain = set(range(120))
    assert language == plain | {900, 901, 902, 905}
    assert duplicates == plain | {902, 905}
    assert clean == plain | {905}
    assert mixed == sharded and mixed < clean and len(mixed) >= 0.8 * len(clean)


def test_texts_in_an_unlearned_language_are_dropped(spark, scratch):
    rows, _ = made_up_corpus()
    foreign = ["Вчера вечером мы долго гуляли по старому городу и говорили о времени.", "昨日の夜、私たちは古い町を長い間歩きました。" * 5,
               "Dün akşam eski şehirde uzun süre yürüdük ve zamanın ne kadar hızlı geçtiğini konuştuk."]
    docs = spark.createDataFrame(rows[:120] + [(1000 + i, t, None, None, 1) for i, t in enumerate(foreign)], SCHEMA)
    assert {r["doc_id"] for r in cp.keep_known_languages(spark, docs, scratch).collect()} == set(range(120))
    one = docs.where("lang = 'en' or lang is null")  # a single language has all words of any text
    assert {r["doc_id"] for r in cp.keep_known_languages(spark, one, scratch).collect()} == set(range(0, 120, 2))


def test_one_document_of_each_group_stays_whatever_the_ids(spark, scratch):
    one, two, three = (" ".join(f"{k}{i}" for i in range(40)) for k in "abc")
    rows = [(7, one), (7, two), (7, two), (3, two + " end"), (None, one + " end"), (None, three), (None, three + " end"), (None, three)]
    docs = spark.createDataFrame([(d, t, "en", "s", 1) for d, t in rows], SCHEMA)
    got = [(r["doc_id"], r["text"][0]) for r in cp.drop_near_duplicates(spark, docs, scratch).collect()]
    assert sorted(got, key=str) == [(3, "b"), (7, "a"), (None, "c")]


def test_held_out_documents_stay(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").where("text rlike '[A-Za-z]'")
    assert cp.keep_known_languages(spark, docs, sf_mid).count() == docs.count()


def test_columns_of_the_input_are_left_alone(spark, scratch):
    rows, passage = made_up_corpus()
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(*r, "example.org", -1, "k") for r in rows[:120]], f"{SCHEMA}, domain string, words int, row_key string")
    columns = docs.columns
    for _, stage in cp.STAGES:
        docs = stage(spark, docs, scratch).checkpoint()
        assert docs.columns[:len(columns)] == columns
        assert {(r["domain"], r["words"], r["row_key"]) for r in docs.collect()} == {("example.org", -1, "k")}


def test_empty_tables(spark, scratch):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in cp.STAGES:
        docs = stage(spark, docs, scratch)
    assert docs.collect() == []
