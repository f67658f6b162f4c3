"""The corpus pipeline end to end.  Personal data in it is made up."""

import pytest

import corpus_pipeline


def test_every_stage_takes_effect(spark, data_dir, scratch):
    source = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    long = source.where("lang = 'en' and length(text) > 800").orderBy("doc_id").limit(2).collect()
    passage = "entirely new words that only a test item of this benchmark has in this very order"
    rows = [(10_001, long[0].text, None, "x", 1), (10_002, long[0].text.upper(), None, "x", 1),
            (10_003, f"{long[1].text[300:800]} {passage} mail ann.lee@mail.example.com", None, "x", 1), (10_004, "12 34", None, "x", 1),
            (10_005, None, None, None, None)]
    source.union(spark.createDataFrame(rows, source.schema)).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == [*source.columns, "pieces", "lossless"]
    kept = {r.doc_id: r for r in found.collect()}
    assert not {10_001, 10_002, 10_004, 10_005} & set(kept)
    assert passage not in kept[10_003].text and "ann.lee" not in kept[10_003].text and long[1].text[300:800] in kept[10_003].text
    assert all(r.lossless for r in kept.values()) and len(kept) > 0.8 * source.count()


def test_a_stopped_run_goes_on_where_it_was(spark, scratch, documents, monkeypatch):
    texts = {1: "some words of a first text", 2: "some words of a first text", 3: "others that say something else", 4: None, 5: ""}
    documents(texts, lang="en").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    calls = []

    def counted(name, stage, fails):
        def run(*args):
            calls.append(name)
            if fails:
                raise InterruptedError
            return stage(*args)
        return name, run

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*s, fails=s[0] == "benchmark") for s in stages])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, scratch)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*s, fails=False) for s in stages])
    found = corpus_pipeline.run(spark, scratch)
    assert calls == ["language", "near_duplicates", "benchmark", "benchmark", "personal_data", "pieces"]
    assert sorted(r.doc_id for r in found.collect()) == [1, 3]
    corpus_pipeline.run(spark, scratch)
    assert len(calls) == 6


def test_empty_table(spark, scratch, documents):
    documents({}).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
