"""Katz scores against a direct implementation of the model on dictionaries."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from encore.llm import backoff_tables, katz

LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _tokens(text):
    return [*(text or "").translate(LETTERS).split(), None]


class Direct:
    """The model of word pairs, kept in dictionaries."""

    def __init__(self, texts):
        lists = [_tokens(t) for t in texts]
        self.words = Counter(w for x in lists for w in x)
        self.pairs = Counter(p for x in lists for p in zip(["<begin>", *x], x))
        self.n = sum(self.words.values())
        factor = [katz.good_turing([sum(c == r for c in x.values()) for r in range(1, katz.SMALL + 2)]) for x in (self.pairs, self.words)]
        discounted = [{k: c * (f[c] if c <= katz.SMALL else 1) for k, c in x.items()} for x, f in zip((self.pairs, self.words), factor)]
        self.after, self.alone = {}, {w: c / (self.n + 1) for w, c in discounted[1].items()}
        self.unknown = 1 - sum(self.alone.values())
        for (h, w), c in discounted[0].items():
            self.after.setdefault(h, {})[w] = c
        self.total = Counter()
        for (h, _), c in self.pairs.items():
            self.total[h] += c

    def chance(self, h, w):
        seen = self.after.get(h, {})
        if w in seen:
            return seen[w] / (self.total[h] + 1)
        left = 1 - sum(seen.values()) / (self.total[h] + 1)
        return left / (1 - sum(self.alone[x] for x in seen)) * self.alone.get(w, self.unknown)

    def score(self, text):
        found = _tokens(text)
        return sum(math.log10(self.chance(h, w)) for h, w in zip(["<begin>", *found], found))

    def base(self, text):
        return sum(math.log10((self.words[w] + 0.1) / (self.n + 0.1 * (len(self.words) + 1))) for w in _tokens(text))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    made = {i: " ".join(f"W{int(rng.paretovariate(0.8)) % 300}" for _ in range(rng.randrange(0, 60))) for i in range(300)}
    return made | {300: None, 301: "", 302: "never seen", 303: "w1 " * 500, 304: "é É", 305: made[0]}


@pytest.mark.parametrize("common_count, part_tokens, chunk", [(1000, 4_000_000, 4_000_000), (40, 700, 500), (10**9, 500, 4_000_000)])
def test_scores_equal_the_direct_model(documents, texts, monkeypatch, common_count, part_tokens, chunk):
    monkeypatch.setattr(katz, "COMMON_COUNT", common_count)
    monkeypatch.setattr(katz, "COMMON", 500)
    monkeypatch.setattr(katz, "PART_TOKENS", part_tokens)
    monkeypatch.setattr(katz, "CHUNK_TOKENS", chunk)
    direct = Direct([t for i, t in texts.items() if i % 5])
    rows = katz.katz_scores(documents(texts), F.col("doc_id") % 5 != 0).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        text = texts[r.doc_id]
        assert (r.trained, r.n_tokens, r.train_tokens) == (r.doc_id % 5 != 0, len(_tokens(text)), direct.n)
        assert r.n_known == sum(w in direct.words for w in _tokens(text))
        assert r.base_score == pytest.approx(direct.base(text), rel=1e-9)
        assert r.score == pytest.approx(direct.score(text), rel=1e-9)


def test_chances_sum_to_one(texts):
    direct = Direct(texts.values())
    for h in ["<begin>", "w1", "w2", "é", "never", "not there"]:
        assert sum(direct.chance(h, w) for w in [*direct.words, "another word"]) == pytest.approx(1)


def test_held_out_texts_are_likelier_than_under_single_words(spark, data_dir):
    rows = katz.held_out_scores(spark, f"{data_dir}/sf0.01").where("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_empty_table_and_no_training_texts(documents):
    assert katz.katz_scores(documents({}), F.lit(True)).collect() == []
    row, = katz.katz_scores(documents({1: "some words"}), F.lit(None).cast("boolean")).collect()
    assert (row.score, row.n_known, row.train_tokens) == (0.0, 0, 0) and row.base_score == pytest.approx(0)


def test_stored_model_scores_new_texts_as_the_direct_model_does(documents, texts, scratch):
    learnt = [t for i, t in texts.items() if i % 5]
    direct = Direct(learnt)
    backoff_tables.store_model(documents(enumerate(learnt)), scratch)
    new = [(i, t) for i, t in texts.items() if not i % 5 or i > 299] + [(0, texts[0]), (None, "w1 W2"), (7, "w1 w1 another")]
    rows = backoff_tables.score_texts(documents(new), scratch).collect()
    expected = [(i, len(_tokens(t)), sum(w in direct.words for w in _tokens(t)), direct.base(t), direct.score(t)) for i, t in new]
    order = lambda row: (row[0] is None, row[0] or 0, row[1], row[3])
    for row, wanted in zip(sorted(map(tuple, rows), key=order), sorted(expected, key=order), strict=True):
        assert row[:3] == wanted[:3] and row[3:] == pytest.approx(wanted[3:], rel=1e-9)


def test_stored_model_without_texts(documents, scratch):
    backoff_tables.store_model(documents({}), scratch)
    assert backoff_tables.score_texts(documents({}), scratch).collect() == []
    row, = backoff_tables.score_texts(documents({1: "some words"}), scratch).collect()
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, 0.0) and row.base_score == pytest.approx(0)
