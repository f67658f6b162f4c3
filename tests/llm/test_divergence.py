"""Source divergence against plain arithmetic over dictionaries.  All texts are made up for the test."""

import collections
import random
import re

import numpy as np
import pytest

from encore.llm.divergence import merge, source_divergence

ROW = "doc_id long, text string, lang string, source string"


def brute_force(rows, min_docs=3, top_terms=200):
    uses, docs = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for _, text, lang, source in rows:
        lang, source, text = lang or "", source or "", text or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        uses[lang, source].update(terms)
        docs[lang].update(set(terms))
    found = []
    for lang in {lang for lang, _ in uses}:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        groups = {s: c for (g, s), c in uses.items() if g == lang}
        whole = sum(groups.values(), collections.Counter())

        def prices(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        price = {s: prices(c) for s, c in groups.items()}
        base = prices(whole)
        for s, p in price.items():
            pairs = [(o, sum((p[t] - q[t]) ** 2 // q[t] for t in kept)) for o, q in price.items() if o != s]
            terms = [(t, (p[t] - base[t]) ** 2 // base[t]) for t in kept if groups[s][t] and p[t] > base[t]]
            for part, items, top in (("pair", pairs, None), ("term", terms, top_terms)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                found += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(items[:top])]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = ["Alpha", "beta", "Ärger", "ärger", "ÉTÉ", "x1y", "don't", "名前", "gamma", "delta", "rare"] + [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(9) for j in range(9)]
    found = [(i, " ".join(draw.choices(words, k=draw.choice([0, 3, 40]))), draw.choice(["en", "de"]), draw.choice("abcde")) for i in range(120)]
    return found + [(200, None, None, None), (201, "solo", "fr", "a"), (202, "", "fr", "b"), (203, "12 34", "en", "numbers"), (204, "beta " * 3000, "en", "a"),
                    (204, "beta " * 3000, "en", "a")]


@pytest.mark.parametrize("block_terms", [7, 1 << 16])
def test_matches_brute_force(spark, rows, block_terms):
    found = source_divergence(spark.createDataFrame(rows, ROW).repartition(5), top_terms=10, block_terms=block_terms)
    assert dict(found.dtypes) == {"lang": "string", "source": "string", "part": "string", "item": "string", "value": "bigint", "rank": "int"}
    assert sorted(map(tuple, found.collect())) == brute_force(rows, top_terms=10)


def test_merge_stays_exact_for_huge_counts():
    ids, kept = (np.array([1, 5, 9]), np.array([5, 7])), 6
    counts = (np.array([4 * 10**14, 3, 10**13]), np.array([9 * 10**13, 10**14]))
    totals = tuple(int(n.sum()) for n in counts)
    given = [dict(zip(i.tolist(), n.tolist())) for i, n in zip(ids, counts)]
    p, q = ([1 + 10**9 * (g.get(t, 0) + 1) // (total + kept) for t in (1, 5, 7, 9, 11, 12)] for g, total in zip(given, totals))
    want = sum((x - y) ** 2 // y for x, y in zip(p, q)), sum((y - x) ** 2 // x for x, y in zip(p, q))
    assert merge(ids, counts, totals, kept, 6) == want


def test_empty_table_and_clashing_columns(spark):
    assert source_divergence(spark.createDataFrame([], ROW)).count() == 0
    clash = spark.createDataFrame([(1, "a b", "en", "s", 7, "t", 3)], f"{ROW}, n int, term string, id int")
    assert source_divergence(clash).count() == 0
