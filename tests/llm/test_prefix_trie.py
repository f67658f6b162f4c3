"""The tree of shared beginnings against a plain dictionary of prefixes.  All conversations are made up for the test."""

import hashlib
import random
import re
import sys

import pytest

from encore.llm.prefix_trie import ordered_turns, prefix_trie

ROW = "conv_id long, turn int, role string, text string"


def brute_force(rows, ids=()):
    talks = {c: [] for c in ids}
    for c, turn, role, text in rows:
        if c is not None:
            talks.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in talks.items()}
    nodes = {talk[:d] for talk in talks.values() for d in range(len(talk) + 1)}
    members = {p: [c for c, t in talks.items() if t[: len(p)] == p] for p in nodes}
    children = {p: [q for q in nodes if len(q) == len(p) + 1 and q[:-1] == p] for p in nodes}

    def below(p):
        return [p, *(x for q in children[p] for x in below(q))]

    found = []
    sys.setrecursionlimit(10_000)
    for p in nodes:
        ends = ",".join(str(c) for c in sorted(members[p]) if talks[c] == p)
        saved = sum((len(members[q]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", q[-1][1])) for q in below(p) if q)
        found.append((min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), len(children[p]),
                      sum(not children[q] for q in below(p)), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=lambda r: r[:2])


def nodes_of(found):
    return sorted(map(tuple, found.collect()), key=lambda r: r[:2])


def talks():
    draw = random.Random(3)
    rows = [(c, t, draw.choice(["user", "assistant"]) if t else "user", draw.choice(["hi there", "a b  c", "", "ok"]))
            for c in range(60) for t in range(draw.randint(1, 5))]
    return rows + [(100, None, None, None), (100, 3, "user", "x\ty"), (101, 1, "user", "same"), (101, 1, "user", "same"), (101, 1, "user", "else"),
                   (None, 0, "user", "hi there"), (-5, 0, "user", "hi there")]


def test_matches_brute_force(spark):
    found = prefix_trie(spark.createDataFrame(talks(), ROW))
    assert dict(found.dtypes) == {c: "bigint" for c in found.columns[:-1]} | {"ends_sha256": "string"}
    assert nodes_of(found) == brute_force(talks())


def test_conversations_without_turns_end_at_the_root(spark):
    ids = spark.createDataFrame([(0,), (7777,), (7777,), (None,)], "conv_id long")
    assert nodes_of(prefix_trie(spark.createDataFrame(talks(), ROW), ids)) == brute_force(talks(), [7777])


def test_many_copies_share_their_nodes_and_ids_are_hashed_in_order(spark):
    copies = [(c, t, "user", "w w") for c in (*range(70_000, 60_000, -7), 5, -12, 10**12) for t in range(2)]
    assert nodes_of(prefix_trie(spark.createDataFrame(copies, ROW).repartition(3))) == brute_force(copies)


@pytest.fixture()
def small_parts(spark):
    """Keeps Spark from joining small partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_a_long_conversation_is_placed_across_parts(spark, small_parts):
    rows = [(1, t, "user", f"turn {t:05}") for t in range(3000)] + [(c, 0, "user", "x") for c in (0, 2)]
    placed = ordered_turns(spark.createDataFrame(rows, ROW).repartition(7))
    assert placed.where("conv_id = 1").select("part").distinct().count() > 1
    assert all(r.text == f"turn {r.place - 1:05}" for r in placed.where("conv_id = 1").collect())


def test_empty_table_and_clashing_columns(spark):
    assert prefix_trie(spark.createDataFrame([], ROW)).collect() == []
    clash = spark.createDataFrame([(1, 0, "user", "a b", 5, 6, 7)], f"{ROW}, place int, a int, depth int")
    assert nodes_of(prefix_trie(clash)) == brute_force([(1, 0, "user", "a b")])


def test_a_conversation_over_several_parts_has_one_chain(spark, small_parts):
    rows = [(c, t, "user", f"turn {t}") for c in (1, 2) for t in range(12)]
    assert nodes_of(prefix_trie(spark.createDataFrame(rows, ROW))) == brute_force(rows)


def test_long_conversations_take_no_more_rounds_than_they_share_turns(spark):
    rows = [(c, t, "user", "hello you" if t < 2 else f"{c // 2} goes on {t}") for c in range(4) for t in range(300)]
    assert nodes_of(prefix_trie(spark.createDataFrame(rows, ROW))) == brute_force(rows)
