"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random

import pytest

from encore.llm import near_duplicates


def _shingles(text, length=5):
    found = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not found:
        return set()
    n = min(length, len(found))
    return {tuple(found[i : i + n]) for i in range(len(found) - n + 1)}


def _brute_force(texts, percent):
    sets = {i: _shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    keys = sorted(texts)
    for n, a in enumerate(keys):
        for b in keys[n + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in texts}


def _made_up_texts(n_groups=12, copies=9, seed=5):
    rng = random.Random(seed)
    texts = {}
    for _ in range(n_groups):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(3, 120))]
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randrange(0, 4)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(400)}"
            texts[len(texts) * 3 + 1] = " ".join(words)
    texts |= {2: None, 5: "", 8: " \n ", 11: "One", 14: "one", 17: texts[1].upper(), 20: "é É ß", 23: "w1 " * 3000}
    return texts


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_equal_brute_force(documents, percent):
    texts = _made_up_texts()
    rows = near_duplicates.near_duplicate_groups(documents(texts), percent / 100).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == _brute_force(texts, percent)


def test_buckets_of_many_blocks_lose_no_link(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 150)
    texts = _made_up_texts(n_groups=2, copies=60, seed=8)
    rows = near_duplicates.near_duplicate_groups(documents(texts), 0.85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == _brute_force(texts, 85)


def test_dropping_keeps_columns_one_of_each_group_and_rows_without_id(documents):
    texts = [(4, "a b c d e f"), (3, "A b c d e f"), (9, "other words are here now"), (9, "other words are here now"),
             (None, "a b c d e f"), (7, None)]
    frame = documents(texts).withColumnRenamed("source", "component_id")
    left = near_duplicates.drop_near_duplicates(frame)
    assert left.columns == frame.columns
    assert sorted((r.doc_id or 0 for r in left.collect())) == [0, 3, 7, 9]


def test_empty_table(documents):
    assert near_duplicates.near_duplicate_groups(documents({})).collect() == []
