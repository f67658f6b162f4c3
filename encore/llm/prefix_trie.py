"""The tree of all beginnings that conversations share, and what caching them would save.

A node of depth ``d`` stands for one sequence of ``d`` first turns; the
conversations that begin with it are its members.  The tree is peeled from its
deepest turns: at each depth, the nodes that survive from below meet the
conversations that end there, equal sequences become one node, and its last
turn is taken off to find the node's parent.  Members are added up on the way,
so each round handles nodes, not the conversations below them, and a beginning
that a third of all conversations share is never gathered in one place.

Below the last turn that different conversations share there is nothing to
merge.  Such a tail is worked out at once, from running sums over its turns,
and enters the peeling where it meets another conversation.  So there are only
as many rounds as the longest shared beginning has turns, however long single
conversations are.  Every round reads the turns of its own depth only and
writes its nodes to the shared folder.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import settled, shared_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Ids of conversations that are written out together before they are hashed.
ID_RANGE = 1 << 16


def _up_to_here(turns: DataFrame, order: list, fold: Callable[[Column], Column], combine: Callable[[Column, Column], Column],
                **values: Column) -> DataFrame:
    """Fold each of ``values`` over a conversation's turns up to the current one.

    ``turns`` lie in parts of the order by conversation and turn, so a
    conversation of any length is folded part by part.
    """
    turns = turns.withColumns(values)
    within = Window.partitionBy("conv_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    past = turns.groupBy("conv_id", "part").agg(*(fold(F.col(v)).alias(v) for v in values))
    past = past.select("conv_id", "part", *(fold(F.col(v)).over(earlier).alias(f"past_{v}") for v in values))
    # A part continues one conversation at most, so this has no more rows than there are parts.
    past = past.where(F.col(f"past_{next(iter(values))}").isNotNull())
    turns = turns.withColumns({v: fold(F.col(v)).over(within) for v in values}).join(F.broadcast(past), ["conv_id", "part"], "left")
    return (turns.withColumns({v: combine(F.col(v), F.coalesce(f"past_{v}", F.lit(0))) for v in values})
            .drop(*(f"past_{v}" for v in values)))


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Each turn's ``place`` in its conversation, from 1: ``conv_id``, ``part``, ``place``, ``role`` and ``text``.

    Turns follow by number, those without one first; equal numbers by role and
    text.  A null role or text counts as empty.  Turns without ``conv_id``
    belong to no conversation and are left out.
    """
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    # Stored once: the parts must not change if a task is repeated.
    turns = settled(turns.repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id()))
    return _up_to_here(turns, order, F.sum, lambda a, b: a + b, place=F.lit(1).cast("long")).drop("turn")


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node from its lists of ids, which arrive in order."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(("depth", "a", "b"), node), ends_sha256=digest.hexdigest())])

    for batch in batches:
        for *key, ids in zip(*(batch.column(c).to_pylist() for c in ("depth", "a", "b", "ids"))):
            if key != node:
                if node:
                    yield row()
                node, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
    if node:
        yield row()


def _digests(ended: DataFrame) -> DataFrame:
    lists = (ended.groupBy("depth", "a", "b", F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
             .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")))
    return (lists.repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "range")
            .mapInArrow(_hash_ids, "depth long, a long, b long, ends_sha256 string"))


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    - ``conv_id``: the smallest member; with ``depth`` it names the node;
    - ``parent_conv_id``: the parent's; null for the root, at depth 0;
    - ``n_convs``, ``n_children``, ``n_leaves``: members, children, and
      childless nodes at or below the node;
    - ``saved_tokens``: words that needn't be read again if each node at or
      below this one is read once instead of once per member;
    - ``ends_sha256``: digest of the ids of the conversations that end here,
      ascending, joined by commas.

    For the order of turns and for nulls see :func:`ordered_turns`.  Repeated
    rows are turns of their own.  ``ids`` (``conv_id``) may name conversations
    that have no turns; they end at the root.  Without conversations there are
    no nodes.  Sequences are told apart by 128 bits of hash.
    """
    spark = conversations.sparkSession
    folder = f"{shared_dir(spark)}/trie-{uuid.uuid4().hex}"
    turns = ordered_turns(conversations).select(
        "conv_id", "part", "place", F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
        *(F.xxhash64(F.lit(seed), "place", "role", "text").alias(name) for name, seed in (("own_a", 1), ("own_b", 2))))
    turns = _up_to_here(turns, ["place"], F.bit_xor, lambda a, b: a.bitwiseXOR(b), a=F.col("own_a"), b=F.col("own_b"))
    turns = _up_to_here(turns, ["place"], F.sum, lambda a, b: a + b, read=F.col("words"))
    # Taking off a turn leaves the key of the turns before it, and the words read so far.
    turns = turns.select("conv_id", "place", "words", "read", "a", "b", F.col("a").bitwiseXOR(F.col("own_a")).alias("up_a"),
                         F.col("b").bitwiseXOR(F.col("own_b")).alias("up_b"))
    turns.repartitionByRange("place", "conv_id").sortWithinPartitions("place").write.parquet(f"{folder}/turns")
    turns = spark.read.parquet(f"{folder}/turns")

    ended = turns.groupBy("conv_id").agg(F.max("place").alias("depth"), F.max_by(F.struct("a", "b", "read"), "place").alias("last"))
    ended = ended.select("conv_id", "depth", "last.*")
    if ids is not None:
        silent = ids.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        ended = ended.union(silent.join(ended, "conv_id", "left_anti").select("conv_id", *[F.lit(0).cast("long")] * 4))
    ended = settled(ended)
    # Equal conversations go on as one, their smallest.
    talks = settled(ended.groupBy("depth", "a", "b", "read").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")))
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    links = ("a", "b", "up_a", "up_b")

    alone = (turns.join(talks.select("conv_id"), "conv_id", "left_semi").groupBy("place", "a", "b")
             .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("conv_id", "up_a", "up_b", (F.col("read") - F.col("words")).alias("before"))).alias("turn"))
             .where("n = 1").select("place", "a", "b", "turn.*"))
    whole = talks.select("conv_id", "depth", "n_convs", "read")
    saved = ((F.col("n_convs") - 1) * (F.col("read") - F.col("before"))).alias("saved_tokens")
    one = F.lit(1).cast("long")
    alone = alone.join(whole, "conv_id").select(
        "conv_id", "place", *links, "n_convs", (F.col("place") < F.col("depth")).cast("long").alias("n_children"), one.alias("n_leaves"), saved)
    alone.write.parquet(f"{folder}/tails")
    alone = spark.read.parquet(f"{folder}/tails")

    top = alone.groupBy("conv_id").agg(F.min_by(F.struct("place", "up_a", "up_b", "saved_tokens"), "place").alias("top"))
    tail = F.col("top").isNotNull()
    arrived = settled(talks.join(top, "conv_id", "left").select(
        F.coalesce(F.col("top.place") - 1, "depth").alias("depth"), F.coalesce("top.up_a", "a").alias("a"), F.coalesce("top.up_b", "b").alias("b"), "conv_id",
        "n_convs", tail.cast("long").alias("n_children"), tail.cast("long").alias("n_leaves"), F.coalesce("top.saved_tokens", F.lit(0)).alias("saved_tokens")))
    nodes = alone.withColumnRenamed("place", "depth")
    deepest = arrived.agg(F.max("depth")).first()[0]
    survivors = None
    for depth in range(-1 if deepest is None else deepest, -1, -1):
        level = arrived.where(F.col("depth") == depth).drop("depth")
        if survivors is not None:
            level = level.union(survivors)
        found = level.groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in sums))
        found = found.withColumn("n_leaves", F.greatest("n_leaves", one))
        if depth:
            last = turns.where(F.col("place") == depth).select("conv_id", "words", "up_a", "up_b")
            found = found.join(last, "conv_id").withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words"))
        else:
            found = found.withColumns({c: F.lit(None).cast("long") for c in ("up_a", "up_b")})
        path = f"{folder}/nodes/depth={depth}"
        found.select("conv_id", *links, *sums).write.parquet(path)
        survivors = spark.read.parquet(path).select(
            F.col("up_a").alias("a"), F.col("up_b").alias("b"), "conv_id", "n_convs", one.alias("n_children"), "n_leaves", "saved_tokens")

    if deepest is not None:
        nodes = nodes.unionByName(spark.read.parquet(f"{folder}/nodes").withColumn("depth", F.col("depth").cast("long")))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(parents, ["depth", "up_a", "up_b"], "left").join(_digests(ended), ["depth", "a", "b"], "left")
    return found.select("conv_id", "depth", "parent_conv_id", *sums, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
