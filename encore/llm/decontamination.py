"""Find and remove passages of a benchmark's test items in training documents.

Every run of ``window`` consecutive words of an item is a forbidden window.
Of each window only two hashes and its items' numbers are broadcast, some 30
bytes, and the documents' windows are looked up as they are scanned; nothing of
the documents is shuffled.  The first hash finds candidates.  The second is a
cryptographic hash of the words themselves, and a hit counts only if it agrees
too.  A benchmark of more than ``PASS_WINDOWS`` windows is split, and the
documents are scanned once for each part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import settled
from encore.llm.wordhash import ALPHANUMERIC, Words, runs, small_batches, words

WINDOW = 10
#: Windows broadcast at once, about 120 MB.
PASS_WINDOWS = 4_000_000


def _check(w: Words, start: int, length: int) -> int:
    """A 64-bit hash of the words from ``start`` on."""
    phrase = b" ".join(w.data[a:b].tobytes() for a, b in zip(w.start[start : start + length], w.end[start : start + length]))
    return int.from_bytes(blake2b(phrase, digest_size=8).digest(), "little", signed=True)


def _windows(benchmark: DataFrame, window: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            items, lengths, codes, checks = [], [], [], []
            keys = batch.column(0).to_pylist()
            for row, to, w in words(batch.column(1), ALPHANUMERIC):
                for i in range(to - row):
                    a, b = w.first[i], w.first[i + 1]
                    length = min(window, b - a)
                    for at, code in enumerate(runs(w.hash[a:b], length).tolist() if length else []):
                        items.append(keys[row + i])
                        lengths.append(int(length))
                        codes.append(code)
                        checks.append(_check(w, a + at, length))
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, pa.string()), pa.array(lengths, pa.int32()),
                 pa.array(np.array(codes, dtype=np.uint64).view(np.int64)), pa.array(checks, pa.int64())],
                names=["item", "length", "code", "check"])

    return benchmark.mapInArrow(cut, "item string, length int, code long, check long").distinct()


class Forbidden(NamedTuple):
    """Windows of one length, sorted by ``code``; ``seen`` marks the codes' upper bits, the rest of which ``shift`` drops."""

    seen: np.ndarray
    shift: np.uint64
    code: np.ndarray
    check: np.ndarray
    item: np.ndarray


def _lookup(rows: pa.Table) -> tuple[dict[int, Forbidden], list[str | None]]:
    """Forbidden windows by length, and the items that their numbers stand for."""
    encoded = pa.concat_arrays(rows["item"].chunks or [pa.array([], pa.string())]).dictionary_encode()
    # A window whose item has no id points to the last name.
    names, item = [*encoded.dictionary.to_pylist(), None], encoded.indices.fill_null(-1).to_numpy()
    length, code, check = (rows[c].to_numpy() for c in ("length", "code", "check"))
    found = {}
    for size in np.unique(length).tolist():
        mine = np.flatnonzero(length == size)
        mine = mine[np.argsort(code[mine].view(np.uint64))]
        codes = code[mine].view(np.uint64)
        # About one bit in eight is set, so most other windows are told apart by one look.
        bits = max(16, (8 * len(codes)).bit_length())
        shift = np.uint64(64 - bits)
        seen = np.zeros(1 << bits, dtype=bool)
        seen[codes >> shift] = True
        found[size] = Forbidden(seen, shift, codes, check[mine], item[mine])
    return found, names


def _mark(w: Words, table: tuple[dict[int, Forbidden], list], hit: np.ndarray, items: dict[int, set]) -> None:
    owner = np.repeat(np.arange(len(w.first) - 1), np.diff(w.first))
    forbidden, names = table
    for length, f in forbidden.items():
        found = runs(w.hash, length)
        at = np.flatnonzero(f.seen[found >> f.shift])
        at = at[owner[at] == owner[at + length - 1]]
        first, last = (np.searchsorted(f.code, found[at], side) for side in ("left", "right"))
        for i, a, b in zip(*(x[first < last].tolist() for x in (at, first, last))):
            same = f.item[a:b][f.check[a:b] == _check(w, i, length)]
            if len(same):
                hit[i : i + length] = True
                items.setdefault(int(owner[i]), set()).update(names[k] for k in same.tolist() if names[k] is not None)


def _spans(hit: np.ndarray) -> list[int]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0]))))
    return edges.tolist()


def _without(text: str, spans: list[int]) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    raw = text.encode()
    (_, _, w), = words(pa.array([text]), ALPHANUMERIC)
    edges = [0, *(x for a, b in zip(spans[::2], spans[1::2]) for x in (w.start[a], w.end[b - 1])), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()


def _scanner(shared, text: str, keep: list[str]) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in small_batches(batches, text):
            counts, spans, items = [], [], []
            earlier = batch.column("__spans").to_pylist()
            known = batch.column("__items").to_pylist()
            for row, to, w in words(batch.column(text), ALPHANUMERIC):
                hit = np.zeros(len(w.hash), dtype=bool)
                found: dict[int, set] = {}
                _mark(w, table, hit, found)
                for i in range(to - row):
                    mine = hit[w.first[i] : w.first[i + 1]]
                    before = earlier[row + i]
                    for a, b in zip(before[::2], before[1::2]):
                        mine[a:b] = True
                    counts.append(len(mine))
                    spans.append(_spans(mine) if mine.any() else [])
                    items.append(sorted(found.get(i, set()).union(known[row + i])))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(counts, pa.int64()),
                 pa.array(spans, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
                names=[*keep, "__words", "__spans", "__items"])

    return scan


def _scanned(documents: DataFrame, benchmark: DataFrame, window: int, text: str, keep: list[str],
             finish: Callable | None = None) -> DataFrame:
    """``keep`` of ``documents`` with ``__words``, hit word ranges ``__spans`` and ``__items``.

    ``finish`` turns these batches into batches of ``keep`` alone, in the same Python process.
    """
    spark = documents.sparkSession
    windows = settled(_windows(benchmark, window))
    passes = max(1, -(-windows.count() // PASS_WINDOWS))
    added = "__words long, __spans array<int>, __items array<string>"
    frame = documents.selectExpr("*", "0L __words", "cast(array() as array<int>) __spans", "cast(array() as array<string>) __items")
    for i in range(passes):
        rows = windows.where(F.pmod("code", F.lit(passes)) == i).toArrow()
        columns = keep if i == passes - 1 else documents.columns
        schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name in columns), added])
        columns = [c for c in documents.columns if c in columns]
        scan = _scanner(spark.sparkContext.broadcast(_lookup(rows)), text, columns)
        if finish and i == passes - 1:
            return frame.mapInArrow(lambda batches: finish(scan(batches)), documents.select(*(f"`{c}`" for c in columns)).schema)
        frame = frame.mapInArrow(scan, schema)
        if passes > 1:
            frame = settled(frame)
    return frame


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                      text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """How much of each document occurs in the benchmark's items.

    Words are runs of ASCII letters (case ignored), digits and characters
    beyond ASCII.  An item shorter than ``window`` words is one window as a
    whole.  Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an
    occurring window), ``items`` (sorted ids, as strings, of the items whose
    windows occur) and ``contaminated``.  A null or wordless text has no words
    and is clean; an item without id counts for hits but isn't listed.
    """
    items = benchmark.select(F.col(f"`{item_col}`").cast("string").alias("item"), F.col(f"`{item_text_col}`").alias("text"))
    documents = documents.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    found = _scanned(documents, items, window, "text", ["doc_id"])
    hits = F.aggregate("__spans", F.lit(0), lambda total, edge: edge - total)
    return found.select("doc_id", F.col("__words").alias("n_words"), hits.cast("long").alias("n_hit"),
                        F.col("__items").alias("items"), (F.size("__spans") > 0).alias("contaminated"))


def remove_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, drop_share: float = 0.5,
                              text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``documents`` without the passages that occur in the benchmark.

    A document of which ``drop_share`` or more of the words are hit is dropped;
    from others the hit spans are cut out.  Clean rows stay as they are.
    """
    items = benchmark.select(F.col(f"`{item_col}`").cast("string").alias("item"), F.col(f"`{item_text_col}`").alias("text"))
    names = documents.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes = batch.column(text_col), batch.column("__words").to_pylist()
            stays, changed = np.ones(len(texts), dtype=bool), {}
            for i, spans in enumerate(batch.column("__spans").to_pylist()):
                if spans:
                    stays[i] = sum(spans[1::2]) - sum(spans[::2]) < drop_share * sizes[i]
                    changed[i] = _without(texts[i].as_py(), spans)
            if changed:
                texts = pa.array([changed.get(i, text) for i, text in enumerate(texts.to_pylist())], pa.string())
            columns = [texts if c == text_col else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(columns, names=names).filter(pa.array(stays))

    return _scanned(documents, items, window, text_col, names, cut)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document of ``documents``: the words that occur in items of ``benchmark``, and a digest of those items."""
    found = benchmark_overlap(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
