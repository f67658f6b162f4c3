"""Language mixtures, on held-out labels and on texts joined from two languages."""

import pytest
from pyspark.sql import functions as F

from encore.llm import languages


@pytest.fixture(scope="module")
def table(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").cache()


@pytest.fixture(scope="module")
def model(table):
    return languages.train(table.where("doc_id % 2 = 0"))


def test_held_out_accuracy(table, model):
    rows = languages.identify(table.where("doc_id % 2 = 1 and lang is not null and length(text) > 40"), model).collect()
    right = sum(r.lang == r.lang_pred for r in rows)
    assert right >= 0.97 * len(rows) > 100


def test_mixture_finds_both_languages_and_their_shares(spark, table, model):
    long = table.where("doc_id % 2 = 1 and length(text) between 1500 and 4000")
    one, two = (long.where(F.col("lang") == x).orderBy("doc_id").first().text[:1400] for x in ("de", "es"))
    joined = spark.createDataFrame([(1, f"{one} {two}"), (2, one)], "doc_id long, text string")
    both, single = languages.identify(joined, model).orderBy("doc_id").collect()
    assert set(both.lang_shares) == {"de", "es"} and 0.35 < both.lang_shares["de"] < 0.65
    assert single.lang_shares == {"de": 1.0}


def test_texts_without_letters_and_clashing_names(spark, model):
    rows = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 ... €", "x"), (4, "the", "x")],
                                 "doc_id long, text string, score string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in languages.identify(rows, model).collect()}
    assert {i: found[i] for i in (1, 2, 3)} == {i: ("und", 0.0) for i in (1, 2, 3)}
    assert found[4][0] == "en"
    kept = languages.keep_identified(rows, model)
    clashing = languages.keep_identified(rows.withColumn("score", F.lit("own")), model)
    assert {r.score for r in clashing.collect()} == {"own"}
    assert kept.columns == rows.columns and [r.doc_id for r in kept.collect()] == [4]


def test_untrained_model_determines_nothing(spark, documents):
    model = languages.train(documents({1: "some words", 2: None}, lang=None))
    assert [r.lang_pred for r in languages.identify(documents({1: "some words"}), model).collect()] == ["und"]
    assert languages.identify(documents({}), model).collect() == []


def test_sample_is_bounded_and_independent_of_row_order(documents):
    rows = {i: f"word{i} text" for i in range(300)}
    frame = documents(rows, lang="xx")
    (_, a), (_, b) = languages.train(frame, sample=50), languages.train(frame.repartition(7, "n_chars").orderBy(F.desc("doc_id")), sample=50)
    assert (a == b).all()


def test_nothing_identified_is_lost(spark, documents, table, model):
    unlabelled = documents({1: "some words", 2: None})
    assert languages.keep_identified(unlabelled, languages.train(unlabelled)).count() == 2
    long = table.where("doc_id % 2 = 1 and length(text) between 1500 and 4000")
    parts = [long.where(F.col("lang") == x).orderBy("doc_id").first().text[:1400] for x in ("en", "de", "fr")]
    manual = documents({1: " ".join(parts)})
    assert max(languages.identify(manual, model).first().lang_shares.values()) < 0.5
    assert languages.keep_identified(manual, model).count() == 1


def test_hundreds_of_languages(documents):
    # Made-up languages, each with words of its own.
    texts = {i: " ".join(f"{chr(0x4E00 + i)}{chr(0x5E00 + i * 7 + k)}" for k in range(7)) for i in range(300)}
    model = languages.train(documents(texts, lang={i: f"x{i}" for i in texts}))
    assert len(model[0]) == 300
    assert all(r.lang_pred == f"x{r.doc_id}" for r in languages.identify(documents(texts), model).collect())
