"""Find documents that are nearly the same, by MinHash signatures in bands.

1. Each text becomes a set of hashed word runs (shingles).  Equal sets form a
   class that goes on as one row, so thousands of exact copies cost one.
2. A class gets many universal hash minima.  Classes that agree on all minima
   of a band share a bucket; bands that gather the same classes count once.
3. Within a bucket, signatures rule out unlike pairs and full sets confirm the
   rest.  Buckets are dealt out in blocks of bounded size.  Classes that the
   first pass left apart in a bucket of several blocks are then compared with
   all blocks of that bucket, so no pair of a bucket is missed.
4. Links that suffice to connect a group, not all its pairs, go to the
   connected components.

A pair at the threshold shares no band with a probability of
``(1 - threshold ** rows) ** bands``: about 7 in a million at 0.8 with the
default 30 bands of 5 rows, and 2 in 100 million at 0.85.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.components import connected_components
from encore.session import settled
from encore.llm.wordhash import mix, shingles, small_batches, words

SHINGLE_WORDS = 5
BANDS = 30
ROWS = 5
#: Shingles of one block of a bucket; a longer text makes a block by itself.
BLOCK_SHINGLES = 500_000
#: A list of at most so many ids (16 MB) is broadcast, so that texts needn't be shuffled to meet it.
BROADCAST_IDS = 1_000_000

_random = np.random.default_rng(20_240_229)
_FACTORS = (_random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)[:, None]
_OFFSETS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint64).astype(np.uint32)[:, None]


def _minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash function over a set."""
    low = np.full(BANDS * ROWS, 0xFFFFFFFF, dtype=np.uint32)
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 2048):
        np.minimum(low, (_FACTORS * values[None, at : at + 2048] + _OFFSETS).min(axis=1), out=low)
    return low


def _texts_to_sets(ids: pa.Array, texts: pa.Array, length: int) -> Iterator[tuple[int | None, np.ndarray]]:
    keys = ids.to_pylist()
    for row, to, w in words(texts):
        for i in range(to - row):
            yield keys[row + i], shingles(w.hash[w.first[i] : w.first[i + 1]], length)


def _signatures(documents: DataFrame, length: int) -> DataFrame:
    """Per document: size and digest of its shingle set, and the bucket of each band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, digests, minima = [], [], [], []
            for key, found in _texts_to_sets(batch.column(0), batch.column(1), length):
                ids.append(key)
                sizes.append(len(found))
                sums = [len(found), int(found.sum()), int(mix(found ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum())]
                digests.append(np.array(sums, dtype=np.uint64).tobytes() if len(found) else None)
                minima.append(_minima(found))
            if not ids:
                continue
            bands = np.stack(minima).reshape(len(ids), BANDS, ROWS).astype(np.uint64)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(ids), BANDS)).copy()
            for i in range(ROWS):
                keys = mix(keys + bands[:, :, i])
            offsets = np.arange(0, keys.size + 1, BANDS, dtype=np.int32)
            buckets = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), buckets],
                names=["doc_id", "n_shingles", "digest", "buckets"])

    return documents.mapInArrow(sign, "doc_id long, n_shingles long, digest binary, buckets array<long>")


def _sets(documents: DataFrame, length: int) -> DataFrame:
    """Per document: its full shingle set, and one byte of each minimum to compare first."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            ids, marks, sets = [], [], []
            for key, found in _texts_to_sets(batch.column(0), batch.column(1), length):
                ids.append(key)
                marks.append((_minima(found) & np.uint32(0xFF)).astype(np.uint8).tobytes())
                sets.append(found.tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(marks, pa.binary()), pa.array(sets, pa.binary())],
                names=["head", "marks", "shingles"])

    return documents.mapInArrow(build, "head long, marks binary, shingles binary")


def _linker(threshold: Fraction):
    """A function that connects the alike classes of one block."""
    t = float(threshold)
    # Six standard deviations below the expected agreement at the threshold.
    agreeing = BANDS * ROWS * t - 6 * (BANDS * ROWS * t * (1 - t)) ** 0.5

    def link(block: pa.Table) -> pa.Table:
        ids = block["head"].to_pylist()
        sets = [np.frombuffer(x, dtype=np.uint64) for x in block["shingles"].to_pylist()]
        marks = np.stack([np.frombuffer(x, dtype=np.uint8) for x in block["marks"].to_pylist()])
        sizes = np.array([len(x) for x in sets])
        _, group = np.unique(block["component"].to_numpy(), return_inverse=True)
        waiting = np.ones(len(ids), dtype=bool)
        links = []
        while True:
            # All pairs left to compare have a side outside the largest group.
            left = np.flatnonzero(waiting & (group != np.bincount(group).argmax()))
            if not len(left):
                break
            one = left[0]
            waiting[one] = False
            near = ((group != group[one]) & (np.minimum(sizes, sizes[one]) >= t * np.maximum(sizes, sizes[one]) - 1)
                    & ((marks == marks[one]).sum(axis=1) >= agreeing))
            for other in np.flatnonzero(near):
                if group[other] == group[one]:
                    continue
                small, large = sorted((sets[one], sets[other]), key=len)
                at = np.searchsorted(large, small)
                common = int((large[np.minimum(at, len(large) - 1)] == small).sum())
                if common * threshold.denominator >= (len(small) + len(large) - common) * threshold.numerator:
                    links.append((ids[one], ids[other]))
                    group[group == group[other]] = group[one]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return link


def _listed(ids: DataFrame) -> DataFrame:
    """Distinct ids, ready to join with texts."""
    ids = settled(ids.distinct())
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _blocks_of(total: str) -> F.Column:
    return F.ceil(F.col(total) / BLOCK_SHINGLES)


def near_duplicate_groups(documents: DataFrame, threshold: float = 0.8, shingle_words: int = SHINGLE_WORDS,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the group of near-duplicates it belongs to.

    Returns ``doc_id``, ``n_shingles`` (distinct shingles), ``component_id``
    (smallest id reachable over links, the document's own id included) and
    ``kept`` (true for one document of each group).  Two documents are linked
    if their shingle sets have a Jaccard similarity of ``threshold`` or more.
    A text of fewer than ``shingle_words`` words is one shingle; a null text or
    one without words has none and is linked with nothing.  Rows whose id is
    null are returned unlinked and kept.  Ids are whole numbers.
    """
    documents = documents.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    signed = settled(_signatures(documents, shingle_words))
    heads = signed.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.min("doc_id").alias("head"))
    heads = settled(heads.where(F.col("head").isNotNull()))

    classes = signed.join(heads.select("head"), F.col("doc_id") == F.col("head"), "left_semi").dropDuplicates(["doc_id"])
    members = classes.select(F.col("doc_id").alias("head"), "n_shingles", F.explode("buckets").alias("bucket"))
    shared = (members.groupBy("bucket")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("total"), F.bit_xor(F.xxhash64("head")).alias("who"))
              .where(F.col("n") > 1)
              .groupBy("n", "total", "who").agg(F.min("bucket").alias("bucket")))
    members = settled(members.join(shared.select("bucket", "total"), "bucket")
                      .withColumn("blocks", _blocks_of("total"))
                      .withColumn("block", F.pmod(F.xxhash64("head", "bucket"), "blocks")))
    candidates = _listed(members.select("head"))
    sets = _sets(documents.join(candidates, F.col("doc_id") == F.col("head"), "left_semi"), shingle_words)
    sets = settled(sets.dropDuplicates(["head"]))
    link = _linker(Fraction(str(threshold)))

    first = members.select("head", "bucket", "block", F.col("head").alias("component")).join(sets, "head")
    links = settled(first.groupBy("bucket", "block").applyInArrow(link, "a long, b long"))
    groups = connected_components(links)

    # Buckets of several blocks: what is outside the bucket's main group meets every block.
    split = members.where("blocks > 1").join(groups.withColumnRenamed("node", "head"), "head", "left")
    split = settled(split.withColumn("component", F.coalesce("component", "head")))
    main = (split.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("main")))
    strays = split.join(main, "bucket").where(F.col("component") != F.col("main"))
    parts = (strays.groupBy("bucket").agg(F.sum("n_shingles").alias("stray_total"))
             .select("bucket", _blocks_of("stray_total").alias("parts")))
    strays = strays.join(parts, "bucket").select(
        "head", "component", "bucket", F.pmod(F.xxhash64("head"), "parts").alias("part"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    others = split.join(parts, "bucket").select(
        "head", "component", "bucket", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "block")
    second = strays.union(others).distinct().join(sets, "head")
    more = second.groupBy("bucket", "part", "block").applyInArrow(link, "a long, b long")
    groups = connected_components(links.union(settled(more)))

    found = heads.join(groups.withColumnRenamed("node", "head"), "head", "left")
    found = found.select("digest", F.coalesce("component", "head").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signed.join(found, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(documents: DataFrame, threshold: float = 0.8, shingle_words: int = SHINGLE_WORDS,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near-duplicates: the one with the smallest id of each group stays.

    Columns are those of ``documents``.  Rows that repeat an id count as one
    document; rows without an id stay.
    """
    groups = settled(near_duplicate_groups(documents, threshold, shingle_words, id_col, text_col).select("doc_id", "kept"))
    dropped = groups.where(~F.col("kept")).select(F.col("doc_id").alias("__id"))
    repeated = groups.where("kept and doc_id is not null").groupBy(F.col("doc_id").alias("__id")).count().where("count > 1").select("__id")
    same = F.col(f"`{id_col}`") == F.col("__id")
    single = documents.join(_listed(dropped.union(repeated)), same, "left_anti")
    return single.union(documents.join(_listed(repeated), same, "left_semi").dropDuplicates([id_col]))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicates in the ``documents`` table, linked from a similarity of 0.85."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"), threshold=0.85)
