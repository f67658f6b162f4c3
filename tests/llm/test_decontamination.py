"""Benchmark passages in documents against a brute-force search."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from encore.llm import decontamination
from encore.llm.wordhash import ALPHANUMERIC, runs, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _brute_force(texts, items, window=10):
    expected = {}
    for key, text in texts.items():
        found, hit, seen = _words(text), set(), set()
        for item, passage in items:
            whole = _words(passage)
            n = min(window, len(whole))
            for at in range(len(whole) - n + 1 if n else 0):
                for i in range(len(found) - n + 1):
                    if found[i : i + n] == whole[at : at + n]:
                        hit.update(range(i, i + n))
                        seen.add(str(item))
        expected[key] = (len(found), len(hit), sorted(seen), bool(hit))
    return expected


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(3)
    draw = lambda n: " ".join(f"W{rng.randrange(3000)}" for _ in range(n))
    items = [(i, draw(rng.randrange(8, 40))) for i in range(20)] + [(30, "Short é item"), (31, None), (32, "..."), (3, draw(12))]
    texts = {i: draw(200) for i in range(10)} | {20: None, 21: "", 22: "?!"}
    for i in range(10, 20):
        passage = items[i][1].split()
        texts[i] = f"{draw(20)} {', '.join(passage[:12]).upper()} {draw(5)} {'short, É item short é  ITEM' if i % 2 else ''}\n{passage[-1]}"
    return texts, items


def _item_frame(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("per_pass", [200_000, 60])
def test_overlap_equals_brute_force(spark, documents, made_up, monkeypatch, per_pass):
    monkeypatch.setattr(decontamination, "PASS_WINDOWS", per_pass)
    texts, items = made_up
    rows = decontamination.benchmark_overlap(documents(texts), _item_frame(spark, items)).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows} == _brute_force(texts, items)


@pytest.mark.parametrize("per_pass", [200_000, 60])
def test_removal_cuts_passages_and_leaves_the_rest(spark, documents, made_up, monkeypatch, per_pass):
    monkeypatch.setattr(decontamination, "PASS_WINDOWS", per_pass)
    texts, items = made_up
    items = [x for x in items if x[0] != 30]
    frame = documents(texts | {40: items[5][1]})
    left = {r.doc_id: r.text for r in decontamination.remove_benchmark_passages(frame, _item_frame(spark, items)).collect()}
    assert 40 not in left
    assert {i: t for i, t in left.items() if i < 10 or i >= 20} == {i: t for i, t in texts.items() if i < 10 or i >= 20}
    assert not any(hit for _, hit, _, _ in _brute_force(left, items).values())


def test_windows_with_equal_codes_are_told_apart_by_their_words():
    (_, _, w), = words(pa.array(["one two three four"]), ALPHANUMERIC)
    code = int(runs(w.hash, 2)[1].astype(np.int64))
    right = decontamination._check(w, 1, 2)
    rows = pa.table({"item": ["other", "same", None], "length": pa.array([2, 2, 2], pa.int32()), "code": [code] * 3, "check": [right + 1, right, right]})
    hit, items = np.zeros(4, dtype=bool), {}
    decontamination._mark(w, decontamination._lookup(rows), hit, items)
    assert hit.tolist() == [False, True, True, False] and items == {0: {"same"}}
    hit, items = np.zeros(4, dtype=bool), {}
    decontamination._mark(w, decontamination._lookup(rows.slice(0, 1)), hit, items)
    assert not hit.any() and not items


def test_a_large_benchmark_takes_one_scan(spark, documents):
    items = spark.range(3_000).selectExpr("id item_id", "concat_ws(' ', transform(sequence(0, 99), i -> concat('w', id * 100 + i))) text")
    assert 3_000 * 91 < decontamination.PASS_WINDOWS
    passage = " ".join(f"w{i}" for i in range(250_150, 250_165))
    found = decontamination.benchmark_overlap(documents({1: f"some words, then {passage} and more", 2: "w1 w2 w4"}), items)
    assert {r.doc_id: (r.n_hit, r["items"]) for r in found.collect()} == {1: (15, ["2501"]), 2: (0, [])}


def test_empty_tables(spark, documents):
    none = _item_frame(spark, [])
    assert decontamination.benchmark_overlap(documents({}), none).collect() == []
    assert [r.n_hit for r in decontamination.benchmark_overlap(documents({1: "a b"}), none).collect()] == [0]
