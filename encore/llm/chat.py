"""Format conversations as training windows of a bounded number of tokens.

A window has room for a number of tokens, counted over its formatted text.  The
conversation's system turn and up to ``history`` tokens of earlier turns are
repeated in each window; what they leave is the window's share of new turns.
Prefix sums of the turns' tokens place every turn on its conversation's token
line, which is cut into cells of that share.  The turns that lie inside one
cell make a window; a turn that crosses into the next cell makes one by itself,
and repeats less where it needs the room.  Turns are never cut, so only a turn
that is longer than the room exceeds it.  Repeated turns are context: the loss
mask covers every assistant text once.

Prefix sums are taken in two levels, over stretches of turns and over the
stretches' totals, so a conversation of any length is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType

from encore.llm.pieces import default_model
from encore.session import settled

ROOM = 1024
HISTORY = 256
#: Turn numbers that one task sums up at a time.
STRETCH = 1000

#: A turn reads ``<turn ROLE>TEXT</turn>`` and a line end.  Inside role and text
#: the signs of the template are written as an escape sign and a letter.
END = "</turn>\n"
ESCAPES = {"\\": "\\b", "<": "\\l", ">": "\\g"}


def _escaped(column: Column) -> Column:
    for sign, code in ESCAPES.items():
        column = F.replace(column, F.lit(sign), F.lit(code))
    return column


def unescape(text: str) -> str:
    """The original of an escaped role or text."""
    for sign, code in reversed(ESCAPES.items()):
        text = text.replace(code, sign)
    return text


def piece_counter(spark: SparkSession, model_file: str) -> Callable[[Column], Column]:
    """Counts a text's tokens by a SentencePiece model."""
    shared = spark.sparkContext.broadcast(Path(model_file).read_bytes())

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for texts in batches:
            yield pa.array([len(model.encode(text.as_py())) for text in texts], pa.int64())

    return F.arrow_udf(count, "long", ArrowUDFType.SCALAR_ITER)


def _placed(turns: DataFrame) -> DataFrame:
    """Adds ``place`` (rank of the turn), ``before`` (tokens of the earlier turns) and ``whole`` (of all turns)."""
    stretch = F.floor(F.coalesce("turn", F.lit(-1)) / STRETCH)
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    within = Window.partitionBy("conv_id", "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    turns = settled(turns.withColumn("stretch", stretch)
                    .withColumn("place", F.count(F.lit(1)).over(within))
                    .withColumn("before", F.coalesce(F.sum("tokens").over(within), F.lit(0))))
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = (turns.groupBy("conv_id", "stretch").agg(F.count(F.lit(1)).alias("n"), F.sum("tokens").alias("total"))
              .select(F.col("conv_id").alias("c"), F.col("stretch").alias("s"),
                      F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n"),
                      F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("total"), F.sum("total").over(Window.partitionBy("conv_id")).alias("whole")))
    return (turns.join(totals, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("stretch") == F.col("s")))
            .select("conv_id", "role", "head", "body", "tokens", (F.col("place") + F.col("n")).alias("place"),
                    (F.col("before") + F.col("total")).alias("before"), "whole"))


def chat_windows(conversations: DataFrame, room: int = ROOM, history: int = HISTORY,
                 tokens: Callable[[Column], Column] | None = None, target: str = "assistant", system: str = "system") -> DataFrame:
    """Training windows of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``window`` (ascending along the conversation),
    ``n_repeated`` (leading turns that earlier windows hold already),
    ``n_turns``, ``formatted`` and ``loss`` (``start`` and ``length`` in code
    points of each stretch of ``formatted`` to learn from: the texts of
    ``target`` turns that aren't repeated).  Turns of equal number follow in
    order of role and text.  A null role or text counts as empty; rows without
    ``conv_id`` form one conversation.  ``tokens`` maps a column of formatted
    turns to their token counts, by default those of the library's SentencePiece
    model; ``room`` and ``history`` are in those tokens, and ``history`` is at
    most ``room``.
    """
    if not 0 <= history <= room or not room:
        raise ValueError("history must lie between 0 and room")
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    tokens = tokens or piece_counter(conversations.sparkSession, default_model())
    turns = turns.withColumn("head", F.concat(F.lit("<turn "), _escaped(F.col("role")), F.lit(">"))).withColumn("body", _escaped(F.col("text")))
    turns = settled(turns.withColumn("tokens", F.greatest(tokens(F.concat("head", "body", F.lit(END))).cast("long"), F.lit(1))))
    turns = _placed(turns)
    first = (F.col("place") == 0) & (F.col("role") == system)
    openings = settled(turns.where(first).select(F.col("conv_id").alias("o"), F.col("tokens").alias("opening")))
    turns = turns.join(openings, F.col("conv_id").eqNullSafe(F.col("o")), "left").withColumn("opening", F.coalesce("opening", F.lit(0))).drop("o")
    share = F.greatest(F.lit(room - history) - F.col("opening"), F.lit(1))
    # Cells begin after the system turn, which joins the first one.
    at = F.col("before") - F.col("opening")
    cell, last = F.floor(at / share), F.floor((at + F.col("tokens") - 1) / share)
    # What ends in one cell is little more than the cell holds.
    together = F.sum("tokens").over(Window.partitionBy("conv_id", "last")) <= share
    turns = turns.withColumns({"cell": cell, "last": last})
    turns = settled(turns.withColumn("window", F.when(first | (F.col("whole") <= room), 1)
                                     .otherwise(F.col("last") * 2 + F.when((F.col("cell") == F.col("last")) | together, 1).otherwise(0))))

    starts = turns.groupBy("conv_id", "window").agg(F.min("before").alias("start"), F.sum("tokens").alias("new"), F.first("opening").alias("s"))
    # A long turn comes first, then the system turn, then the history.
    left = F.lit(room) - F.col("new")
    opened = (F.col("s") > 0) & (F.col("s") <= left)
    starts = starts.select(F.col("conv_id").alias("c"), F.col("window").alias("w"), "start", opened.alias("opened"),
                           F.least(F.lit(history), left - F.when(opened, F.col("s")).otherwise(0)).alias("past"))
    same = F.col("conv_id").eqNullSafe(F.col("c"))
    # Turns within ``history`` tokens before a window begin in its start's block or the one before.
    block = max(history, 1)
    starts = settled(starts.withColumn("start_block", F.floor(F.col("start") / block)))
    recent = turns.where(~first).withColumn("block", F.explode(F.array(F.floor(F.col("before") / block), F.floor(F.col("before") / block) + 1)))
    recent = (recent.join(starts, same & (F.col("block") == F.col("start_block")))
              .where((F.col("start") > F.col("before")) & (F.col("start") - F.col("before") <= F.col("past")) & (F.col("w") > F.col("window"))))
    opening = turns.where(first).join(starts, same).where((F.col("w") > F.col("window")) & F.col("opened"))
    columns = ["conv_id", "place", "role", "head", "body"]
    parts = (turns.select(*columns, "window", F.lit(False).alias("repeated"))
             .union(recent.select(*columns, "w", F.lit(True)))
             .union(opening.select(*columns, "w", F.lit(True))))

    turn = F.struct("place", "repeated", ((F.col("role") == target) & ~F.col("repeated")).alias("learn"),
                    "head", "body")
    windows = parts.select("conv_id", "window", turn.alias("turn")).groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list("turn")).alias("turns"))
    windows = windows.withColumn("formatted", F.array_join(F.transform(
        "turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), ""))
    sizes = F.aggregate(
        "turns", F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("loss")),
        lambda s, t: F.struct(
            (s["at"] + F.length(t["head"]) + F.length(t["body"]) + F.lit(len(END))).alias("at"),
            F.when(t["learn"], F.concat(s["loss"], F.array(F.struct(
                (s["at"] + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length"))))).otherwise(s["loss"]).alias("loss")))
    return windows.select("conv_id", "window", F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_repeated"),
                          F.size("turns").alias("n_turns"), "formatted", sizes["loss"].alias("loss"))


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns that a formatted window holds."""
    turns = []
    for part in formatted.split(END)[:-1]:
        role, _, text = part.removeprefix("<turn ").partition(">")
        turns.append((unescape(role), unescape(text)))
    return turns


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read windows back: per conversation, digests of all its turns and of all text to learn from.

    Texts are hashed as they stream by in order, so a long conversation takes
    no more memory than one window.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([key], pa.int64()), pa.array([n], pa.int64()), pa.array([turns.hexdigest()]),
                 pa.array([learnt], pa.int64()), pa.array([loss.hexdigest()]), pa.array([length], pa.int64())],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        open_ = False
        for batch in batches:
            for r in batch.to_pylist():
                if not open_ or r["conv_id"] != key:
                    if open_:
                        yield row()
                    open_, key, n, learnt, length = True, r["conv_id"], 0, 0, 0
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                for role, text in parse_turns(r["formatted"])[r["n_repeated"] :]:
                    turns.update(f"{role}\n{text}\n".encode())
                    n += 1
                for span in r["loss"]:
                    text = unescape(r["formatted"][span["start"] : span["start"] + span["length"]])
                    loss.update(text.encode())
                    learnt += len(text)
                length += len(r["formatted"])
        if open_:
            yield row()

    return (windows.select(F.col("conv_id").cast("long").alias("conv_id"), "window", "n_repeated", "formatted", "loss")
            .repartition("conv_id").sortWithinPartitions("conv_id", "window")
            .mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
