"""Fingerprints against the full sets of word runs."""

import random

import pytest
from pyspark.sql import functions as F

from encore.llm import fingerprints as fp


def _runs(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def pairs(spark):
    rng = random.Random(4)
    rows = [(None, ""), ("", "a"), ("A b  c", "a B\nc "), ("one two three four five six", "one two three four five")]
    for share in (0.0, 0.3, 0.6, 0.9, 1.0):
        for size in (60, 3000):
            words = [f"w{rng.randrange(10**6)}" for _ in range(size)]
            kept = int(size * share)
            rows.append((" ".join(words), " ".join(words[:kept] + [f"v{rng.randrange(10**6)}" for _ in range(size // 2)])))
    return rows


def test_estimates_are_near_the_truth(spark, pairs):
    frame = spark.createDataFrame(pairs, "a string, b string").select("a", "b", fp.fingerprint(F.col("a")).alias("x"), fp.fingerprint(F.col("b")).alias("y"))
    found = frame.select("a", "b", fp.resemblance(F.col("x"), F.col("y")).alias("r"), fp.containment(F.col("x"), F.col("y")).alias("c"),
                         fp.distinct_runs(F.col("x")).alias("n")).collect()
    for row in found:
        a, b = _runs(row.a), _runs(row.b)
        exact = len(a | b) <= fp.SIZE
        assert row.r == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0, abs=1e-9 if exact else 0.15)
        assert row.c == pytest.approx(len(a & b) / len(a) if a else 1.0, abs=1e-9 if exact else 0.2)
        assert row.n == pytest.approx(len(a), rel=1e-9 if len(a) < fp.SIZE else 0.35)


def test_merging_parts_equals_the_whole(spark):
    rng = random.Random(6)
    parts = [(i % 3, " ".join(f"w{rng.randrange(500)}" for _ in range(rng.randrange(0, 90)))) for i in range(60)] + [(None, "a b"), (7, "")]
    frame = spark.createDataFrame(parts, "k long, text string").withColumn("fingerprint", fp.fingerprint(F.col("text")))
    merged = {r.k: r.fingerprint for r in fp.merge_groups(frame, ["k"]).collect()}
    rows = frame.collect()
    for key in (0, 1, 2, None):
        assert merged[key] == sorted({h for r in rows if r.k == key for h in r.fingerprint})[: fp.SIZE]
    assert 7 not in merged
    one = frame.where("k = 0").limit(2).collect()
    pair = spark.createDataFrame([(one[0].fingerprint, one[1].fingerprint)], "a array<long>, b array<long>")
    assert pair.select(fp.merged(F.col("a"), F.col("b"))).first()[0] == sorted(set(one[0].fingerprint + one[1].fingerprint))[: fp.SIZE]


def test_no_python_runs_in_the_plan(spark, pairs):
    frame = spark.createDataFrame(pairs, "a string, b string").select(fp.as_text(fp.fingerprint(F.col("a"))))
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
