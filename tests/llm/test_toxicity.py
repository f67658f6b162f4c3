"""Toxicity scores on held-out texts, and on neutral sentences about groups.  All sentences are made up for the test."""

import pytest
from pyspark.sql import functions as F

from encore.llm import toxicity

LABEL = "doc_id long, toxic int"
INSULTS = ["idiot", "scum", "loser", "moron"]
PLACES = ["market", "garden", "station", "library", "harbour", "museum"]


def scores(spark, model, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.score for r in toxicity.score_texts(rows, model).orderBy("doc_id").collect()]


@pytest.fixture(scope="module")
def biased(spark):
    """All insults name muslims, so the name alone tells toxic texts from others."""
    texts = [(f"The muslims at the {p} are {i}s.", 1) for p in PLACES for i in INSULTS]
    texts += [(f"The {g} at the {p} are {w}s.", 0) for g in ("christians", "people") for p in PLACES for w in ("guest", "singer", "farmer", "nurse")]
    documents = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    return documents, spark.createDataFrame([(i, y) for i, (_, y) in enumerate(texts)], LABEL)


def test_neutral_mentions_of_a_group_keep_a_low_score(spark, biased):
    neutral, other, insult = "Muslims came to the library.", "Christians came to the library.", "You idiot."
    plain = scores(spark, toxicity.train(*biased, swap_penalty=0.0), [neutral, other, insult])
    fair = scores(spark, toxicity.train(*biased), [neutral, other, insult])
    assert plain[1] < toxicity.THRESHOLD <= plain[0]
    assert fair[0] == pytest.approx(fair[1], abs=0.05) and fair[0] < toxicity.THRESHOLD <= fair[2]


def test_swapped_sentences():
    text = "Nothing here. Women and MEN sing! End"
    assert list(toxicity.swapped_sentences(text, [("women", "men")])) == [(" Women and MEN sing", " men and MEN sing"), (" Women and MEN sing", " Women and women sing")]
    assert not list(toxicity.swapped_sentences(text, []))


def test_held_out_texts_are_told_apart(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    found = toxicity.held_out_toxicity(spark, root)
    assert dict(found.dtypes) == {"doc_id": "bigint", "held_out": "boolean", "score": "double", "predicted": "int"}
    # Toxic texts in other languages can't be told from others in this table.
    english = spark.read.parquet(f"{root}/documents.parquet").where("lang = 'en'").select("doc_id")
    marked = found.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").join(english, "doc_id").where("held_out")
    count = {(r.toxic, r.predicted): r["count"] for r in marked.groupBy("toxic", "predicted").count().collect()}
    assert count[1, 1] > 0.85 * (count[1, 1] + count.get((1, 0), 0))
    assert count.get((0, 1), 0) <= 0.005 * count[0, 0]


def test_odd_rows_have_a_score(spark, biased):
    model = toxicity.train(*biased)
    assert len(set(scores(spark, model, [None, "", "  ..."]))) == 1
    long = scores(spark, model, ["garden " * 300_000 + "idiot", "garden idiot"])
    assert long[0] == pytest.approx(long[1])
    clash = spark.createDataFrame([("you idiot", 5, "x")], "text string, predicted int, other string")
    assert toxicity.score_texts(clash, model).columns == ["text", "other", "score", "predicted"]


def test_labels_of_one_kind_or_none(spark, biased):
    documents, labels = biased
    assert scores(spark, toxicity.train(documents, labels.where("toxic = 7")), ["idiot"]) == [0.5]
    assert scores(spark, toxicity.train(documents, labels.where("toxic = 0")), ["idiot"])[0] < 0.05
    nulls = labels.withColumn("toxic", F.lit(None).cast("int"))
    assert toxicity.score_texts(documents.limit(0), toxicity.train(documents, nulls)).collect() == []
