"""Encode texts into sampled SentencePiece segmentations, and decode them without loss.

The ways to cut a text into pieces form a lattice.  A forward pass sums the
weights of all ways to reach each character; a backward pass then draws pieces
from the end, each in proportion to the ways that lead to it.  That samples
exactly from the distribution over segmentations.  Random numbers are a hash of
the row's key and the character's place, so a row's result never depends on
its neighbours, the partitioning or a task's second run.

No piece goes on with a blank after another character, so a word and the blanks
before it have a lattice of their own.  The forward pass is done once for each
distinct word of a slice of texts, for all words at a time.  Longer words, such
as texts in a script without blanks, are passed character by character.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.wordhash import mix, small_batches, span_hashes

MODEL_FILE = "piece_bpe_32k.model"
#: Longer words, with the blanks before them, are sampled one by one.
WORD_CHARS = 32
SLICE_CHARS = 1 << 17
#: Characters of longer words whose pieces are looked up at a time.
LOOKUP_CHARS = 1 << 15

_BLANK = 0x2581
_LITERAL_BLANK_SIGN = 0x110000
_BASE = 0x9E3779B97F4A7C15
_SLOT_BITS = 20
_UNKNOWN_WEIGHT = 1e-6


class Pieces(NamedTuple):
    """A vocabulary: weights and hashes of its pieces (id + 1; 0 is no piece), and two slot tables to find them by."""

    weight: np.ndarray
    code: np.ndarray
    slots: tuple[np.ndarray, np.ndarray]
    byte_ids: np.ndarray
    text: list[bytes]
    longest: int


def _slot(code: np.ndarray, table: int) -> np.ndarray:
    return (code >> np.uint64(64 - _SLOT_BITS * (table + 1))) & np.uint64((1 << _SLOT_BITS) - 1)


def load_pieces(model_file: str, smoothing: float = 0.5) -> Pieces:
    """Read a SentencePiece model that has byte pieces.

    Scores of a BPE model are merge ranks; a piece's weight is then the inverse
    of its rank.  Other models score by log probability.  Weights are raised to
    the power ``smoothing``: 1 follows the model, 0 draws evenly from all
    segmentations.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    score = np.array([model.get_score(i) for i in range(n)])
    ranked = bool((score == np.round(score)).all())
    weight = np.zeros(n + 1)
    weight[1:] = (1 / (2 - score) if ranked else np.exp(score)) ** smoothing
    code, byte_ids, text, longest = np.zeros(n + 1, dtype=np.uint64), np.zeros(256, dtype=np.int32), [], 1
    for i in range(n):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            text.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            text.append(b"")
        else:
            total = 0
            for c in piece:
                total = (total * _BASE + ord(c) + 1) % (1 << 64)
            code[i + 1] = total
            text.append(piece.replace("▁", " ").encode())
            longest = max(longest, len(piece))
    code = mix(code)
    slots = tuple(np.zeros(1 << _SLOT_BITS, dtype=np.int32) for _ in range(2))
    for i in np.flatnonzero(code).tolist():
        free = [t for t in range(2) if not slots[t][int(_slot(code[i : i + 1], t)[0])]]
        if not free:
            raise ValueError("two pieces meet in both slot tables; raise _SLOT_BITS")
        slots[free[0]][int(_slot(code[i : i + 1], free[0])[0])] = i
    return Pieces(weight, code, slots, byte_ids, text, longest)


def _find(p: Pieces, code: np.ndarray) -> np.ndarray:
    """Piece id + 1 of each hash, 0 where there is none."""
    first, second = (p.slots[t][_slot(code, t)] for t in range(2))
    return np.where(p.code[first] == code, first, np.where(p.code[second] == code, second, 0))


def _forward(p: Pieces, chars: np.ndarray, lengths: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each end position: ids and cumulative chances of the pieces that may end there, by piece length.

    ``chars`` has a row for each word, longest first.
    """
    prefix = np.zeros((len(chars), chars.shape[1] + 1), dtype=np.uint64)
    ways = np.zeros(prefix.shape)
    ways[:, 0] = 1
    power = np.array([pow(_BASE, k, 1 << 64) for k in range(p.longest + 1)], dtype=np.uint64)
    steps = []
    for end in range(1, chars.shape[1] + 1):
        n = int(np.searchsorted(-lengths, -end, side="right"))
        prefix[:n, end] = prefix[:n, end - 1] * np.uint64(_BASE) + chars[:n, end - 1] + np.uint64(1)
        sizes = range(1, min(end, p.longest) + 1)
        ids = np.stack([_find(p, mix(prefix[:n, end] - prefix[:n, end - k] * power[k])) for k in sizes], axis=1)
        chance = p.weight[ids]
        chance[:, 0] = np.where(ids[:, 0] > 0, chance[:, 0], _UNKNOWN_WEIGHT)
        chance *= ways[:n, end - len(sizes) : end][:, ::-1]
        total = np.cumsum(chance, axis=1)
        ways[:n, end] = total[:, -1]
        steps.append((ids, total / total[:, -1:]))
    return steps


def _sample_short(p: Pieces, chars: np.ndarray, code: np.ndarray, start: np.ndarray, length: np.ndarray, draw: np.ndarray, found: np.ndarray) -> None:
    """Put the pieces (id + 1) of words into ``found``, at the places where they begin; words of one ``code`` are equal."""
    _, example, kind = np.unique(code, return_index=True, return_inverse=True)
    order = np.argsort(-length[example], kind="stable")
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    kind, example = rank[kind], example[order]
    at = start[example][:, None] + np.arange(length[example[0]])
    steps = _forward(p, chars[np.minimum(at, len(chars) - 1)], length[example])

    left = length.copy()
    for end in range(len(steps), 0, -1):
        here = np.flatnonzero(left == end)
        ids, chance = (x[kind[here]] for x in steps[end - 1])
        size = (chance <= draw[start[here] + end - 1][:, None]).sum(axis=1)
        size = np.minimum(size, chance.shape[1] - 1)
        left[here] = end - size - 1
        found[start[here] + left[here]] = ids[np.arange(len(here)), size]


def _sample_long(p: Pieces, chars: np.ndarray, start: np.ndarray, length: np.ndarray, draw: np.ndarray, found: np.ndarray) -> None:
    """Put the pieces (id + 1) of whole words of any length into ``found``, at the places where they begin."""
    first = np.cumsum(length) - length
    depth = np.arange(length.sum()) - np.repeat(first, length) + 1
    at = np.repeat(start, length) + depth - 1
    size, piece = np.empty(len(at), dtype=np.int32), np.empty(len(at), dtype=np.int32)
    ways = [1.0]
    for a in range(0, len(at), LOOKUP_CHARS):
        # Slices overlap by the longest piece, so pieces across their border are found.
        before = min(a, p.longest)
        part = at[a - before : a + LOOKUP_CHARS]
        signs, deep = chars[part] + np.uint64(1), depth[a : a + LOOKUP_CHARS]
        code, ids = np.zeros(len(part), dtype=np.uint64), np.zeros((len(deep), p.longest), dtype=np.int32)
        for k in range(p.longest):
            code[1:] = code[:-1] * np.uint64(_BASE)
            code[0] = 0
            code += signs
            ids[:, k] = np.where(deep > k, _find(p, mix(code))[before:], 0)
        weight = p.weight[ids]
        weight[:, 0] = np.where(ids[:, 0] > 0, weight[:, 0], _UNKNOWN_WEIGHT)
        row, column = np.nonzero(weight)
        ends = np.cumsum(np.bincount(row, minlength=len(deep))).tolist()
        weights, sizes, chosen, i = weight[row, column].tolist(), (column + 1).tolist(), [], 0
        for begins, end, chance in zip((deep == 1).tolist(), ends, draw[part[before:]].tolist()):
            if begins:
                ways = [1.0]
            total, sums = 0.0, []
            for j in range(i, end):
                total += weights[j] * ways[-sizes[j]]
                sums.append(total)
            chosen.append(sizes[min(i + bisect_right(sums, chance * total), end - 1)])
            ways.append(total)
            i = end
            # Only proportions count, so the sums are scaled before they leave the range of numbers.
            if not 1e-100 < total < 1e100:
                ways = [x / total for x in ways[-p.longest :]]
        size[a : a + LOOKUP_CHARS] = chosen
        piece[a : a + LOOKUP_CHARS] = ids[np.arange(len(deep)), size[a : a + LOOKUP_CHARS] - 1]

    steps, ends = size.tolist(), []
    for begin, end in zip(first.tolist(), (first + length).tolist()):
        while end > begin:
            ends.append(end - 1)
            end -= steps[end - 1]
    last = np.array(ends)
    found[at[last] - size[last] + 1] = piece[last]


def _sample(p: Pieces, texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and where each text's ids begin.  No text is empty."""
    sizes = np.array([len(t) + 1 for t in texts])
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    chars = np.frombuffer("".join(f" {t}" for t in texts).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    original = chars.copy()
    chars[original == _BLANK] = _LITERAL_BLANK_SIGN
    chars[original == 0x20] = _BLANK

    place = np.arange(len(chars))
    owner = np.repeat(np.arange(len(texts)), sizes)
    draw = mix(mix(keys.astype(np.uint64))[owner] + (place - bounds[owner]).astype(np.uint64))
    draw = (draw >> np.uint64(11)) * 2.0**-53
    found = np.full(len(chars), -1, dtype=np.int64)

    begins = chars == _BLANK
    begins[1:] &= chars[:-1] != _BLANK
    begins[bounds[:-1]] = True
    start = np.flatnonzero(begins)
    length = np.diff(np.append(start, len(chars)))
    short = length <= WORD_CHARS
    if not short.all():
        _sample_long(p, chars, start[~short], length[~short], draw, found)
    if short.any():
        _sample_short(p, chars, span_hashes(mix(chars), start)[short], start[short], length[short], draw, found)

    first = np.flatnonzero(found >= 0)
    ids = found[first] - 1
    unknown = np.flatnonzero(ids < 0)
    signs = original[first[unknown]]
    count = np.ones(len(ids), dtype=np.int64)
    count[unknown] += (signs >= 0x80).astype(int) + (signs >= 0x800) + (signs >= 0x10000)
    begin = np.concatenate(([0], np.cumsum(count)))
    flat = np.repeat(ids, count)
    for sign in np.unique(signs).tolist():
        for k, byte in enumerate(chr(sign).encode()):
            flat[begin[unknown[signs == sign]] + k] = p.byte_ids[byte]
    return flat.astype(np.int32), begin[np.searchsorted(first, bounds)]


def _encoder(shared, names: list[str], text_col: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            texts = batch.column(text_col).to_pylist()
            keys = batch.column("__key").to_numpy().view(np.uint64)
            full = [i for i, t in enumerate(texts) if t]
            counts, found = np.zeros(len(texts), dtype=np.int64), [np.empty(0, dtype=np.int32)]
            while full:
                n, size = 0, 0
                while n < len(full) and (not n or size + len(texts[full[n]]) <= SLICE_CHARS):
                    size += len(texts[full[n]])
                    n += 1
                now, full = full[:n], full[n:]
                ids, begin = _sample(shared.value, [texts[i] for i in now], keys[now])
                counts[now] = np.diff(begin)
                found.append(ids)
            ends = pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32),
                            mask=np.array([t is None for t in [*texts, ""]]))
            pieces = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pieces], names=[*names, "pieces"])

    return run


def _decoded(text: list[bytes], pieces: pa.Array) -> Iterator[str | None]:
    for row in pieces:
        yield None if row.values is None else b"".join(map(text.__getitem__, row.values.to_numpy().tolist()))[1:].decode()


def _fields(documents: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)


def encode(documents: DataFrame, model_file: str, smoothing: float = 0.5, seed: int = 0,
           id_col: str = "doc_id", text_col: str = "text", check: bool = False) -> DataFrame:
    """``documents`` with ``pieces``, a sampled segmentation of each whole text.

    The same id, seed and text always give the same pieces.  An empty text has
    no pieces; a null text has null.  Characters without a piece become byte
    pieces.  With ``check``, the pieces are decoded at once, and ``lossless``
    tells whether that gave the same text.  Columns of these names are replaced.
    """
    added = ["pieces", "lossless"] if check else ["pieces"]
    documents = documents.drop(*added)
    shared = documents.sparkSession.sparkContext.broadcast(load_pieces(model_file, smoothing))
    run = _encoder(shared, documents.columns, text_col)

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in run(batches):
            same = [text.as_py() == back for text, back in zip(batch.column(text_col), _decoded(shared.value.text, batch.column("pieces")))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(same, pa.bool_())], names=[*batch.schema.names, "lossless"])

    keyed = documents.withColumn("__key", F.xxhash64(F.col(f"`{id_col}`"), F.lit(seed)))
    schema = f"{_fields(documents)}, pieces array<int>"
    return keyed.mapInArrow(checked, f"{schema}, lossless boolean") if check else keyed.mapInArrow(run, schema)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``pieces`` stand for; null pieces give null."""
    encoded = encoded.drop("decoded")
    names = encoded.columns
    shared = encoded.sparkSession.sparkContext.broadcast(load_pieces(model_file).text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(_decoded(shared.value, batch.column("pieces")), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*names, "decoded"])

    return encoded.mapInArrow(run, f"{_fields(encoded)}, decoded string")


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def sampled_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of every document, and whether they decode to its text unchanged."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return encode(documents, default_model(), check=True).select("doc_id", "pieces", "lossless")
