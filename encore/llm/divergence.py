"""How far the sources of a language's texts depart from each other, and in which terms.

Each group of texts (a source within a language) gives every term of the
language a price: its share of the group's terms, smoothed by one occurrence,
in billionths.  What a group's price ``p`` departs from another price ``q`` is
``(p - q)^2 / q``, rounded down.  All of it is integer arithmetic, so results
are exact and the same in every run.

A term that a group lacks has a price too.  Groups are therefore compared by a
sparse merge: each unordered pair of groups brings together two sorted lists
of (term id, count).  The shorter list is looked up in the longer one; terms
in both, in one and in neither are priced apart, for both directions at once.
Lists are cut into blocks of terms, so neither a large group nor a large
vocabulary ends up in a single task.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.session import settled

#: A term is kept if at least this many texts of its language have it.
MIN_DOCS = 3
#: Terms reported per group.
TOP_TERMS = 200
#: Terms of a language that one merge compares at a time.
BLOCK_TERMS = 1 << 16

#: Terms are runs of ASCII letters and characters beyond ASCII; all other bytes separate them.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Long texts are split in parts of about this many bytes, and counts leave a task at this many terms.
_PART_BYTES, _HELD_TERMS = 1 << 20, 250_000


def _terms(text: bytes) -> Iterator[list[bytes]]:
    text, at = text.translate(_TERM_BYTES), 0
    while at < len(text):
        end = text.find(b" ", at + _PART_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    uses: dict[tuple, Counter] = defaultdict(Counter)
    texts: dict[tuple, Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in uses.items():
            n = len(found)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, n), pa.repeat(source, n), pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64()),
                 pa.array([texts[lang, source][term] for term in found], pa.int64())], names=["lang", "source", "term", "n", "docs"])
        uses.clear()
        texts.clear()

    held = 0
    # A few texts at a time leave Arrow's memory.
    for rows in (batch.slice(i, 100) for batch in batches for i in range(0, batch.num_rows, 100)):
        for lang, source, text in zip(*(column.to_pylist() for column in rows.columns)):
            group, own = uses[lang, source], set()
            before = len(group)
            group[b""] += 0  # a group without terms occurs as well
            for terms in _terms(text):
                group.update(terms)
                own.update(terms)
            texts[lang, source].update(own)
            held += len(group) - before
            if held > _HELD_TERMS:
                yield from counted()
                held = 0
    yield from counted()


def kept_terms(documents: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """How often each group of texts uses each term that its language keeps.

    Returns ``lang``, ``source``, ``term``, ``n``, ``id`` (of the term within
    its language), ``in_lang`` (uses in all of the language) and ``first``
    (true in one row of each term).  Every group also has a row with an empty
    term and ``n`` 0.
    """
    texts = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")),
                             F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counts = (texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
              .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    same = Window.partitionBy("lang", "term")
    # Dealt out by term first, so that rows are numbered where the window finds them.
    kept = (counts.repartition("lang", "term").withColumn("row", F.monotonically_increasing_id())
            .withColumns({"in_lang": F.sum("n").over(same), "docs": F.sum("docs").over(same), "id": F.min("row").over(same)})
            .where((F.col("docs") >= min_docs) | (F.col("term") == "")))
    # Row numbers depend on how rows are dealt out: stored once, they stay.
    return settled(kept.select("lang", "source", "term", "n", "id", "in_lang", ((F.col("id") == F.col("row")) & (F.col("term") != "")).alias("first")))


def _price(count: str, total: str) -> Column:
    """The smoothed share in billionths, from 1; long division by thousands, so that no step leaves 64 bits."""
    rest, whole, share = F.col(count) + 1, F.col(total) + F.col("kept"), F.lit(0)
    for _ in range(3):
        share, rest = share * 1000 + F.call_function("div", rest * 1000, whole), rest * 1000 % whole
    return share + 1


def _prices(counts: np.ndarray | int, total: int, kept: int) -> np.ndarray:
    """Like :func:`_price`, for arrays."""
    rest, whole, share = np.asarray(counts, dtype=np.int64) + 1, total + kept, 0
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // whole, rest % whole
    return share + 1


def _apart(p: np.ndarray, q: np.ndarray) -> int:
    return int(((p - q) ** 2 // q).sum())


def merge(ids: tuple[np.ndarray, np.ndarray], counts: tuple[np.ndarray, np.ndarray], totals: tuple[int, int], kept: int, terms: int) -> tuple[int, int]:
    """How far the first group departs from the second, and the second from the first, over a block of ``terms`` terms.

    ``ids`` are ascending; ``totals`` are the groups' uses of the ``kept`` terms of the language.
    """
    if len(ids[0]) > len(ids[1]):
        return merge(ids[::-1], counts[::-1], totals[::-1], kept, terms)[::-1]
    if not terms:
        return 0, 0
    a, b = (_prices(counts[i], totals[i], kept) for i in (0, 1))
    no_a, no_b = (_prices(0, total, kept) for total in totals)
    # Needles ascend, so each search goes on from where the last one ended.
    at = np.searchsorted(ids[1], ids[0])
    shared = at < len(ids[1])
    shared[shared] = ids[1][at[shared]] == ids[0][shared]
    alone = np.ones(len(ids[1]), dtype=bool)
    alone[at[shared]] = False
    neither = terms - len(ids[0]) - int(alone.sum())
    sides = ((a[shared], b[at[shared]]), (a[~shared], no_b), (no_a, b[alone]))
    return (sum(_apart(p, q) for p, q in sides) + neither * _apart(no_a, no_b),
            sum(_apart(q, p) for p, q in sides) + neither * _apart(no_b, no_a))


def _merge_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = {}
        for name in ("ids", "ids2", "counts", "counts2"):
            column = batch.column(name)
            starts = column.offsets.to_numpy()
            lists[name] = np.split(column.flatten().to_numpy(), starts[1:-1] - starts[0])
        found = [merge((a, b), (n, m), (total, total2), kept, terms) for a, b, n, m, total, total2, kept, terms in zip(
            lists["ids"], lists["ids2"], lists["counts"], lists["counts2"],
            *(batch.column(name).to_pylist() for name in ("total", "total2", "kept", "terms")))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), batch.column("source"), batch.column("source2"),
             pa.array([x for x, _ in found], pa.int64()), pa.array([x for _, x in found], pa.int64())],
            names=["lang", "source", "source2", "there", "back"])


def source_divergence(documents: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """Rank, for each group of texts, the other sources of its language and the terms that set it apart.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    In the part ``pair``, ``item`` is another source and ``value`` how far the
    group departs from it, over all terms of the language.  In the part
    ``term``, ``item`` is a term that the group uses more than its language
    does, with what it contributes; the ``top_terms`` first are given.  Equal
    values rank by item.

    A null text, language or source counts as empty; an empty one is a group
    like any other.  Repeated rows count again.  A group without terms, or a
    language in which no term is in ``min_docs`` texts, still has its pairs.
    An empty table gives no rows.
    """
    rows = kept_terms(documents, min_docs)
    langs = rows.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.sum(F.col("first").cast("long")).alias("kept"))
    groups = rows.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang")
    used = rows.where("term <> ''")

    p, q = _price("n", "total"), _price("in_lang", "lang_total")
    terms = (used.where("n > 0").join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
             .where("p > q").withColumn("value", F.expr("(p - q) * (p - q) div q")))

    # Ids are row numbers within stored parts, so a block has no more terms than ids.
    blocked = rows.withColumn("block", F.floor(F.col("id") / block_terms))
    sizes = blocked.groupBy("lang", "block").agg(F.sum(F.col("first").cast("long")).alias("terms"))
    lists = (blocked.where("term <> ''").groupBy("lang", "source", "block").agg(F.sort_array(F.collect_list(F.struct("id", "n"))).alias("uses"))
             .select("lang", "source", "block", F.col("uses.id").alias("ids"), F.col("uses.n").alias("counts")))
    none = F.array().cast("array<bigint>")
    every = (groups.join(sizes, "lang").join(lists, ["lang", "source", "block"], "left")
             .select("lang", "source", "block", "total", "kept", "terms", F.coalesce("ids", none).alias("ids"), F.coalesce("counts", none).alias("counts")))
    every = settled(every)
    other = every.select("lang", "block", *(F.col(c).alias(f"{c}2") for c in ("source", "total", "ids", "counts")))
    pairs = (every.join(other, ["lang", "block"]).where("source < source2")
             .mapInArrow(_merge_pairs, "lang string, source string, source2 string, there long, back long")
             .groupBy("lang", "source", "source2").agg(F.sum("there").alias("there"), F.sum("back").alias("back")))
    both = F.array(F.struct("source", F.col("source2").alias("item"), F.col("there").alias("value")),
                   F.struct(F.col("source2").alias("source"), F.col("source").alias("item"), F.col("back").alias("value")))
    pairs = pairs.select("lang", F.explode(both).alias("side")).select("lang", "side.*")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = pairs.withColumns({"part": F.lit("pair"), "rank": rank})
    terms = terms.withColumns({"part": F.lit("term"), "rank": rank}).where(F.col("rank") <= top_terms)
    return pairs.select(*columns).union(terms.select(*columns))


def audit_sources(spark: SparkSession, root: str) -> DataFrame:
    """Compare all sources of the ``documents`` table in ``root``."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))
